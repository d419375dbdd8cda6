"""Benchmark items inside training texts, found by spaced seeds.

A seed is a hash of the words in a window that leaves out those at fixed
places, so a passage still meets its benchmark item where such a word was
changed. Around each meeting the two texts are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.words import keys, mix, slices, split_letters, word_hashes

# Together these find an item of 8 to 30 words wherever a fifth of its words was changed.
MASKS = ("11011001", "10110101", "11100101", "10011011", "11000111", "01111100")
LEAST_SHARE = 0.8  # of an item's words in common make a leak, wherever the others stand
LEAST_WORDS = 13  # words in common that make one too, if they stand closely together
BLOCK_BYTES = 20_000_000  # benchmark text looked for at once; a larger benchmark takes more passes
LEAK = "array<struct<item_id: {}, first_word: long, words: long, matched: long, item_words: long>>"
_FILTER = np.uint64((1 << 22) - 1)


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each place where a window as long as ``mask`` begins."""
    out = np.zeros(max(0, len(hashes) - len(mask) + 1), np.uint64)
    for i, (key, used) in enumerate(zip(keys(len(mask), seed=3), mask)):
        if used == "1":
            out += hashes[i : i + len(out)] * (key | np.uint64(1))
    return mix(out)


class BenchmarkIndex:
    """The seeds of some benchmark items, sorted, with where each stands."""

    def __init__(self, texts: pa.Array):
        words = split_letters(texts)
        self.hashes, self.starts = word_hashes(words.distinct)[words.codes], words.starts
        lengths = words.counts
        self.masks = [*MASKS, *("1" * int(n) for n in np.unique(lengths) if 0 < n < len(MASKS[0]))]
        self.tables = []
        for mask in self.masks:
            seeds = _seeds(self.hashes, mask)
            item = np.repeat(np.arange(len(lengths)), lengths)[: len(seeds)]
            fits = np.arange(len(seeds)) + len(mask) <= self.starts[item + 1]
            # Items too short for the masks are looked for as they are.
            fits &= (lengths[item] == len(mask)) if mask not in MASKS else (lengths[item] >= len(mask))
            at = np.flatnonzero(fits)
            at = at[np.argsort(seeds[at], kind="stable")]
            present = np.zeros(int(_FILTER) + 1, bool)
            present[seeds[at] & _FILTER] = True
            self.tables.append((seeds[at], at, item[at], present))

    def meetings(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Rows of (text, item, shift): where a text and an item have a seed in common."""
        owner, found = np.repeat(np.arange(len(starts) - 1), np.diff(starts)), [np.zeros((0, 3), np.int64)]
        for mask, (seeds, places, items, present) in zip(self.masks, self.tables):
            own = _seeds(hashes, mask)
            at = np.flatnonzero(present[own & _FILTER])
            at = at[at + len(mask) <= starts[owner[at] + 1]]
            low, high = np.searchsorted(seeds, own[at]), np.searchsorted(seeds, own[at], "right")
            n = high - low
            row = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            at = np.repeat(at, n)
            shift = (at - starts[owner[at]]) - (places[row] - self.starts[items[row]])
            found.append(np.unique(np.stack([owner[at], items[row], shift], axis=1), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def overlap(self, text: np.ndarray, item: int, shift: int) -> tuple[int, int, int]:
        """First word in the text, length and matching words of what the text
        has of the item, whose words are laid ``shift`` words into the text:
        all from the first to the last equal word if ``LEAST_SHARE`` of the
        item agrees, or else the stretch that agrees best. There a changed
        word weighs four equal ones."""
        own = self.hashes[self.starts[item] : self.starts[item + 1]]
        first, last = max(0, shift), min(len(text), shift + len(own))
        same = text[first:last] == own[first - shift : last - shift]
        equal = np.flatnonzero(same)
        if len(equal) and len(equal) >= LEAST_SHARE * len(own):
            return int(first + equal[0]), int(equal[-1] - equal[0]) + 1, len(equal)
        gain = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
        drop = gain - np.minimum.accumulate(gain)
        end = int(drop.argmax())
        begin = int(gain[: end + 1].argmin())
        return first + begin, end - begin, int(same[begin:end].sum())

    def leaks(self, texts: pa.Array) -> list[list[tuple[int, int, int, int, int]]]:
        """For each text its leaked items: item, first word, words, matching words, words of the item."""
        words = split_letters(texts)
        hashes = word_hashes(words.distinct)[words.codes]
        best: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for i, item, shift in self.meetings(hashes, words.starts).tolist():
            first, n, same = self.overlap(hashes[words.starts[i] : words.starts[i + 1]], item, shift)
            whole = int(self.starts[item + 1] - self.starts[item])
            if same >= min(LEAST_WORDS, LEAST_SHARE * whole) and same > best[i].get(item, (0,) * 4)[3]:
                best[i][item] = (item, first, n, same, whole)
        return [[own[k] for k in sorted(own)] for own in best]


def find_leaks(texts: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``texts`` with ``leaks``: each benchmark item found in the text, with
    where it begins, how long the common stretch is and how much of it agrees.

    Words are runs of letters and digits in any case. NULL and empty texts
    have no leaks, NULL and empty items are never found, and equal items are
    each reported. Every text is read whole and once for each
    ``BLOCK_BYTES`` of benchmark text.
    """
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    kind = LEAK.format(benchmark.schema[item].dataType.simpleString())

    def search(block: int):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").toArrow().combine_chunks()
        shared = texts.sparkSession.sparkContext.broadcast((part["item"].to_pylist(), part["text"].to_pylist()))

        @F.arrow_udf(kind)
        def leaks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            names, passages = shared.value
            index = BenchmarkIndex(pa.array(passages, pa.string()))
            for column in columns:
                rows = [own for part in slices(column) for own in index.leaks(part)] if len(column) else []
                yield pa.array([[dict(zip(("item_id", "first_word", "words", "matched", "item_words"), (names[i], *rest)))
                                 for i, *rest in own] for own in rows], like)

        from pyspark.sql.pandas.types import to_arrow_type
        from pyspark.sql.types import _parse_datatype_string
        like = to_arrow_type(_parse_datatype_string(kind))
        return leaks(F.col(text))

    found = [search(b) for b in range(blocks)]
    return texts.withColumn("leaks", reduce(F.concat, found) if found else F.array().cast(kind))
