"""Words of many texts at once, as numbers.

Operators that read whole texts in Python get them as Arrow arrays. The
functions here split such an array into words without a Python loop over rows
or words: each distinct word is looked at once, and a text is a run of codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8_000_000  # text handled at once, which bounds a task's memory


@dataclass(frozen=True)
class Words:
    codes: np.ndarray  # for each word of each text, its place in ``distinct``
    starts: np.ndarray  # for each text, its first word's place in ``codes``; one more entry ends the last
    distinct: pa.Array  # strings, each once

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in order, NULLs as empty strings, cut between texts so that a
    slice holds ``most`` bytes or a single text. No rows give one empty slice."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts) or at == 0:
        done = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        yield texts.slice(at, end - at)
        at = end


def split_words(texts: pa.Array) -> Words:
    """Lower-case A-Z and split at runs of space, tab, line feed, vertical
    tab, form feed and carriage return."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat, at = split.flatten(), split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0  # white space at an edge leaves an empty word
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(full)])[at], coded.dictionary)


def split_letters(texts: pa.Array) -> Words:
    """Words of letters and digits only, lower-cased in any script."""
    return split_words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN]+", " "))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed random 64-bit numbers."""
    return mix((np.arange(n, dtype=np.uint64) + np.uint64(1 + (seed << 32))) * np.uint64(0x9E3779B97F4A7C15))


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string: its bytes times one random number for
    each position, summed, so that two strings collide with a chance of 2^-56."""
    _, offsets, data = distinct.buffers()
    ends = np.frombuffer(offsets, np.int32)[distinct.offset : distinct.offset + len(distinct) + 1].astype(np.int64)
    if not len(distinct) or ends[0] == ends[-1]:
        return np.zeros(len(distinct), np.uint64)
    lengths = np.diff(ends)
    place = np.arange(ends[0], ends[-1]) - np.repeat(ends[:-1], lengths)
    parts = (np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].astype(np.uint64) + np.uint64(1)) * keys(int(lengths.max()))[place]
    out = np.zeros(len(distinct), np.uint64)
    out[lengths > 0] = np.add.reduceat(parts, (ends[:-1] - ends[0])[lengths > 0])
    return mix(out)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring word hashes."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i, key in enumerate(keys(size, seed=1)):
        out += hashes[i : i + len(out)] * (key | np.uint64(1))
    return mix(out)


def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's words."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[starts])
