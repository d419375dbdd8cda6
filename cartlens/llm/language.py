"""Language identification with bit-sliced n-gram filters.

All languages share one Bloom filter whose every position holds a bit for each
language. The AND of an n-gram's positions is therefore the set of all
languages that have it. For each text and language the set bits are counted,
the count is corrected for the filter's false positives, and the language with
the most n-grams left is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.words import keys, mix, slices
from cartlens.session import work_root

POSITIONS = 1 << 18
PROBES = 3
SAMPLE_TEXTS = 20_000  # labelled texts, in expectation, that the filters are learned from
CHARACTERISTIC = 0.2  # a language has an n-gram that is at least this often as frequent in it as in any other
UNDETERMINED = "und"
SLICE_BYTES = 1_500_000  # text handled at once: its trigrams take some eighty times as much memory


@dataclass(frozen=True)
class LanguageFilters:
    languages: list[str]
    positions: np.ndarray  # one row for every 64 languages: the bits of each position

    def rates(self) -> np.ndarray:
        """Chance that the filter says yes to an n-gram no one put in, for each language."""
        fill = [((self.positions[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(self.languages))]
        return np.array(fill) ** PROBES


_LETTERS: list[np.ndarray] = []


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams of letters, with a blank at a word's edge, as numbers; and for
    each text where its first one stands, with one more entry at the end."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    lowered = pc.utf8_lower(texts)
    ends = np.cumsum(pc.utf8_length(lowered).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    chars = np.frombuffer(("\n" + "\n".join(lowered.to_pylist()) + "\n").encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    chars = np.where(_LETTERS[0][chars], chars, 0)
    grams = (chars[:-2] << 42) | (chars[1:-1] << 21) | chars[2:]
    middle = chars[1:-1] != 0
    return grams[middle], np.concatenate([[0], np.cumsum(middle)])[np.minimum(np.concatenate([[0], ends]), len(middle))]


def _probes(grams: np.ndarray) -> Iterator[np.ndarray]:
    for key in keys(PROBES, seed=2):
        yield (mix(grams.astype(np.uint64) ^ key) & np.uint64(POSITIONS - 1)).astype(np.int64)


def fit_language_filters(texts: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE_TEXTS) -> LanguageFilters:
    """Learn the filters from labelled ``texts``; rows with a NULL label or text don't count.

    sample: about how many texts are read, drawn by a hash of the text. What
    comes back to the driver is at most ``POSITIONS`` rows for 64 languages.
    """
    known = texts.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    planes = np.zeros((max(1, -(-len(languages) // 64)), POSITIONS), np.uint64)
    if not languages:
        return LanguageFilters(languages, planes)
    # The same number of each language, or all it has.
    chance = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / len(sizes) / n))))
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30) < F.get(F.map_values(F.map_filter(chance, lambda k, _: k == F.col("lang"))), F.lit(0)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch["text"], SLICE_BYTES):
                grams, starts = _trigrams(part)
                names = batch["lang"].slice(at, len(part)).to_pylist()
                at += len(part)
                for name in set(names):
                    own = np.repeat([n == name for n in names], np.diff(starts))
                    gram, n = np.unique(grams[own], return_counts=True)
                    yield pa.record_batch({"lang": pa.array([name] * len(gram), pa.string()), "gram": gram, "n": n})

    counts = drawn.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    work_root(texts.sparkSession)
    counts = counts.checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
    most = shares.groupBy("gram").agg(F.collect_list(F.struct("lang", "share")).alias("in"), F.max("share").alias("most"))
    kept = most.select("gram", F.filter("in", lambda x: x["share"] >= CHARACTERISTIC * F.col("most"))["lang"].alias("langs"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bit = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            owners = batch["langs"].to_pylist()
            grams = batch["gram"].to_numpy(zero_copy_only=False)
            for plane in range(len(planes)):
                bits = np.array([sum(1 << (bit[x] % 64) for x in row if bit[x] // 64 == plane) for row in owners], np.uint64)
                for at in _probes(grams):
                    yield pa.record_batch({"plane": np.full(len(at), plane, np.int64), "at": at, "bits": bits.view(np.int64)})

    placed = kept.mapInArrow(place, "plane long, at long, bits long").groupBy("plane", "at").agg(F.bit_or("bits").alias("bits"))
    rows = placed.toArrow()
    planes[rows["plane"].to_numpy(), rows["at"].to_numpy()] = rows["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return LanguageFilters(languages, planes)


def predict_language(texts: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``texts`` with ``lang_pred`` and ``lang_score``.

    The score, from 0 to 1, is the share of the text's n-grams that the
    language has. A text that is NULL or has no letter, and every text where
    no language was learned, is ``und`` with score 0. Of equally good
    languages the first in text order is taken.
    """
    shared = texts.sparkSession.sparkContext.broadcast((filters.languages, filters.positions, filters.rates()))

    @F.arrow_udf("lang_pred string, lang_score double")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, positions, rates = shared.value
        for column in columns:
            names, scores = [], []
            for part in slices(column, SLICE_BYTES) if len(column) else ():
                grams, starts = _trigrams(part)
                n = np.diff(starts)
                found = np.zeros((len(part), max(1, len(languages))))
                for plane in range(len(positions)):
                    owners = np.full(len(grams), ~np.uint64(0))
                    for at in _probes(grams):
                        owners &= positions[plane][at]
                    for i in range(64 * plane, min(64 * plane + 64, len(languages))):
                        yes = (owners >> np.uint64(i % 64)) & np.uint64(1)
                        count = np.diff(np.concatenate([[0], np.cumsum(yes, dtype=np.int64)])[starts])
                        found[:, i] = (count - n * rates[i]) / (1 - rates[i])
                best = found.argmax(axis=1)
                sure = np.clip(found[np.arange(len(part)), best] / np.maximum(n, 1), 0, 1)
                names += [languages[b] if k and languages else UNDETERMINED for b, k in zip(best, n)]
                scores.append(np.where(n > 0, sure, 0.0))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang_pred", "lang_score"])

    told = texts.withColumn("_told", predict(F.col(text)))
    return told.withColumns({"lang_pred": F.col("_told.lang_pred"), "lang_score": F.col("_told.lang_score")}).drop("_told")
