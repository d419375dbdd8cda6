"""Packing tokenised texts into sequences of one length.

Texts are dealt to groups by a hash. Each group packs its texts first-fit
decreasing: a tournament tree over the sequences' free space finds the first
one with room. The emptiest sequences are then cut up to fill the gaps left
in the others, so a group has one sequence with padding at most.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_TEXTS = 2048
END = 1  # the id after every text
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# How the byte-level BPE vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

# The pattern's look-ahead keeps one state for each blank, so very long runs of blanks are encoded on their own.
LONG_TEXT = 100_000
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def pieces(text: str) -> Iterator[tuple[bool, str]]:
    """``text`` in parts that can be encoded one by one, and whether each is a run
    of blanks. The last blank of a run belongs to what follows."""
    at = 0
    for run in BLANKS.finditer(text) if len(text) > LONG_TEXT else ():
        end = run.end() - (run.end() < len(text))
        yield False, text[at : run.start()]
        yield True, text[run.start() : end]
        at = end
    yield False, text[at:]


def token_ids(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Binary column: the ids of ``text`` and the end id, 32 bits each,
    little-endian. NULL counts as empty. ``vocabulary``: path of a file with a
    base64 token and its rank on each line."""
    lines = spark.read.text(vocabulary).collect()  # tens of thousands, as many as the vocabulary has tokens
    ranks = spark.sparkContext.broadcast({b64decode(token): int(rank) for token, rank in (r[0].split() for r in lines if r[0])})

    @F.arrow_udf("binary")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tiktoken import Encoding

        encoding = Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens=SPECIAL)
        blank = Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks.value, special_tokens={})
        end = np.array([END], "<u4").tobytes()

        def ids(text: str) -> bytes:
            parts = ((blank if run else encoding).encode_to_numpy(part, allowed_special="all") for run, part in pieces(text))
            return b"".join(part.astype("<u4").tobytes() for part in parts) + end

        for column in columns:
            yield pa.array((ids(t.as_py() or "") for t in column), pa.binary())

    return encode(text)


class TournamentTree:
    """Free space of sequences in order; each inner node holds the most of its two halves."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put ``size`` into the first sequence with room for it."""
        at = 1
        while at < self.leaves:
            at *= 2
            at += self.most[at] < size
        sequence = at - self.leaves
        self.most[at] -= size
        while at > 1:
            at //= 2
            self.most[at] = max(self.most[2 * at], self.most[2 * at + 1])
        return sequence


def pack(sizes: list[int], room: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (text, start, length) that hold each token of each text once."""
    whole = [[(i, at, room)] for i, n in enumerate(sizes) for at in range(0, n - room + 1, room)]
    rest = sorted(((n % room, i) for i, n in enumerate(sizes) if n % room), key=lambda r: (-r[0], r[1]))
    tree, packed = TournamentTree(len(rest), room), [[] for _ in rest]
    for n, i in rest:
        packed[tree.take(n)].append((i, sizes[i] - n, n))
    packed = sorted((s for s in packed if s), key=lambda s: -sum(p[2] for p in s))
    gaps = [room - sum(p[2] for p in s) for s in packed]
    at = 0
    while at < len(packed) - 1:
        if not gaps[at]:
            at += 1
            continue
        i, start, n = packed[-1].pop()
        moved = min(n, gaps[at])
        packed[at].append((i, start, moved))
        gaps[at] -= moved
        if moved < n:
            packed[-1].append((i, start + moved, n - moved))
        if not packed[-1]:
            packed.pop()
            gaps.pop()
        else:
            gaps[-1] += moved
    return whole + packed


def pack_texts(texts: DataFrame, vocabulary: str, *, key: str = "doc_id", text: str = "text", room: int = 2048) -> DataFrame:
    """One row for each piece of a text in a sequence of at most ``room`` ids.

    Columns: ``key``; start, the text's ids before the piece; length; ids
    (32-bit little-endian); doc_tokens, all ids of the text with the end id;
    sequence_id; offset in the sequence. A NULL text is packed as its end id.
    Rows with the same key are packed as texts of their own. An empty table
    gives no row.
    """
    spark = texts.sparkSession
    groups = -(-texts.count() // GROUP_TEXTS) or 1
    group = F.pmod(F.xxhash64(F.lit("group"), F.col(key), F.col(text)), F.lit(groups))
    dealt = texts.select(F.col(key), group.alias("_group"), token_ids(spark, F.col(text), vocabulary).alias("_ids"))
    kind = dealt.schema[key].dataType.simpleString()

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = [memoryview(i.as_buffer()) for i in table["_ids"]]
        sizes = [len(i) // 4 for i in ids]
        rows = [(i, start, n, number, offset) for number, pieces in enumerate(pack(sizes, room))
                for (i, start, n), offset in zip(pieces, np.cumsum([0] + [p[2] for p in pieces]).tolist())]
        owner, start, length, number, offset = (list(c) for c in zip(*rows))
        first = table["_group"][0].as_py() << 32
        return pa.table({
            key: table[key].take(pa.array(owner)),
            "start": pa.array(start, pa.int64()),
            "length": pa.array(length, pa.int64()),
            "ids": pa.array([bytes(ids[i][4 * a : 4 * (a + n)]) for i, a, n in zip(owner, start, length)], pa.binary()),
            "doc_tokens": pa.array([sizes[i] for i in owner], pa.int64()),
            "sequence_id": pa.array([first + n for n in number], pa.int64()),
            "offset": pa.array(offset, pa.int64()),
        })

    return dealt.groupBy("_group").applyInArrow(pack_group, f"`{key}` {kind}, {PIECES}")
