"""Near-duplicate texts from SetSketch registers.

A text's set of word shingles is summed up in registers, each the truncated
logarithm of a minimum over hashed shingles. Bands of registers put similar
texts in common buckets. Each bucket names its smallest key as a hub, so texts
that share a bucket share a hub, and the hub's group compares their full sets.
Where a group has two texts only, a likelihood estimate from all registers
together first drops those that are far from similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.words import Words, keys, mix, shingles, slices, split_words, word_hashes
from cartlens.session import work_root

BANDS, BAND = 36, 4  # two texts at similarity 0.8 miss each other in all bands with a chance of 1 in 100 million
REGISTERS = BANDS * BAND
BASE = 1.001  # ratio between neighbouring register values
FAR = 0.6  # an estimate below this is more than five standard errors below 0.8
GROUP_TEXTS = 2000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's begin.
    A text with fewer than ``size`` words has its whole sequence as one."""
    words: Words = split_words(texts)
    hashes, n = word_hashes(words.distinct)[words.codes], words.counts
    runs = shingles(hashes, size)
    owner = np.repeat(np.arange(len(texts)), n)[: len(runs)]
    inside = np.arange(len(runs)) + size <= words.starts[owner + 1]
    short = np.flatnonzero((n > 0) & (n < size))
    alone = np.array([shingles(hashes[words.starts[i] : words.starts[i + 1]], int(n[i]))[0] for i in short], np.uint64)
    owner, runs = np.concatenate([owner[inside], short]), np.concatenate([runs[inside], alone])
    order = np.lexsort((runs, owner))
    owner, runs = owner[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (runs[1:] != runs[:-1])
    return runs[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _registers(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of registers for each set that isn't empty."""
    first = starts[:-1][np.diff(starts) > 0]
    out = np.empty((len(first), REGISTERS), np.uint16)
    for i, key in enumerate(keys(REGISTERS, seed=5) if len(first) else ()):
        least = np.minimum.reduceat(sets * (key | np.uint64(1)), first).astype(np.float64)
        # The minimum of uniform numbers as one of exponential numbers, then its truncated logarithm.
        out[:, i] = np.floor(1 - np.log(-np.log1p(-np.clip(least / 2.0**64, 2.0**-64, 1 - 2.0**-53))) / np.log(BASE)).clip(0, 65535)
    return out


def similarity_estimate(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which the registers ``a`` and ``b`` of sets
    of known sizes compare as they do (more, less, equal) most likely."""
    share = (sizes_a / (sizes_a + sizes_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(share / (1 - share), (1 - share) / share)

    def ahead(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    more, less = ahead(share - (1 - share) * grid), ahead((1 - share) - share * grid)
    n_more, n_less = ((x.sum(1))[:, None] for x in (a > b, a < b))
    fit = n_more * np.log(more) + n_less * np.log(less) + (REGISTERS - n_more - n_less) * np.log(np.clip(1 - more - less, 1e-9, 1))
    return np.take_along_axis(grid, fit.argmax(1)[:, None], 1)[:, 0]


def linked_sets(sets: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set that it is linked with, directly or through
    others: full sets are compared, and those already reached are left out."""
    sizes, n = np.diff(starts), len(starts) - 1
    label = np.full(n, -1)
    owner = np.repeat(np.arange(n), sizes)
    shingle = np.unique(sets, return_inverse=True)[1]
    order = np.argsort(shingle, kind="stable")
    kept = n

    def postings() -> tuple[np.ndarray, np.ndarray]:
        rows = order[label[owner[order]] < 0]
        return owner[rows], np.searchsorted(shingle[rows], np.arange(shingle.max(initial=-1) + 2))

    holders, at = postings()
    for first in range(n):
        reached = [first] if label[first] < 0 else []
        label[reached] = first
        while reached:
            x = reached.pop()
            own = shingle[starts[x] : starts[x + 1]]
            count = at[own + 1] - at[own]
            rows = np.repeat(at[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(holders[rows], minlength=n)
            near = np.flatnonzero((label < 0) & (common > 0) & (100 * common >= percent * (sizes + sizes[x] - common)))
            label[near] = first
            reached += near.tolist()
            left = int((label < 0).sum())
            if left < kept // 2:
                kept = left
                holders, at = postings()
    return label


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (columns a and b), where the
    component is its smallest node. Stars are moved to ever smaller centres
    until nothing changes; each round is checkpointed."""
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = edges.union(edges.select("b", "a"))
        centre = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(centre, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            centre.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        # A star forest: no node has two centres and no centre has one itself.
        settled = smaller.groupBy("a").count().where("count > 1").isEmpty() and smaller.join(smaller.select(F.col("b").alias("a")), "a", "left_semi").isEmpty()
        edges = smaller
        if settled:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def near_duplicate_groups(texts: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, n_shingles, component_id and kept for each row of ``texts``.

    Two texts are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more. component_id is the
    smallest key that a text is linked with, through others too, and ``kept``
    marks the text that has this key. Texts without a word have no shingle
    and are linked with nothing. Rows with a NULL key are kept, each for itself.
    """
    @F.arrow_udf("n long, twin binary, bands array<long>, registers binary")
    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = []
            for part in slices(column, 4_000_000) if len(column) else ():
                sets, starts = shingle_sets(part, words)
                n = np.diff(starts)
                registers = _registers(sets, starts)
                marks = np.ascontiguousarray(registers).view(np.uint64).reshape(-1, BANDS)
                bands = mix(marks ^ keys(BANDS, seed=6)[None, :]).view(np.int64)
                sums = [np.add.reduceat(mix(sets ^ k), starts[:-1][n > 0]) if len(sets) else np.zeros(0, np.uint64) for k in keys(2, seed=7)]
                row = np.where(n > 0, np.cumsum(n > 0) - 1, 0)
                empty = pa.array(n == 0)

                def spread(values: list) -> list:
                    return [None if e else values[r] for r, e in zip(row.tolist(), empty.to_pylist())]

                parts.append(pa.StructArray.from_arrays([
                    pa.array(n.astype(np.int64)),
                    pa.array(spread([a.tobytes() + b.tobytes() for a, b in zip(*sums)]), pa.binary()),
                    pa.array(spread(list(bands)), pa.list_(pa.int64())),
                    pa.array(spread([r.tobytes() for r in registers]), pa.binary()),
                ], ["n", "twin", "bands", "registers"]))
            yield pa.concat_arrays(parts)

    work_root(texts.sparkSession)
    sketched = texts.select(F.col(key).alias("id"), measure(F.col(text)).alias("s")).select("id", "s.*").checkpoint()
    # Texts with equal sets are one from here on; the smallest key stands for them.
    classes = sketched.where(F.col("twin").isNotNull() & F.col("id").isNotNull()).groupBy("twin").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("registers").alias("registers"))
    classes = classes.checkpoint()
    # A mark is mixed with its band's key, so it names the bucket alone.
    buckets = classes.select("id", F.explode("bands").alias("mark"))
    hub = F.min("id").over(Window.partitionBy("mark"))
    members = buckets.withColumn("hub", hub).where("id != hub").select("hub", "id").distinct().checkpoint()
    grouped = members.groupBy("hub").agg(F.count("*").alias("others"), F.min("id").alias("one")).checkpoint()

    @F.arrow_udf("double")
    def estimate(a: pa.Array, b: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.float64())
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (a, b))
        return pa.array(similarity_estimate(x, y, n.to_numpy(), m.to_numpy()))

    one, other = (classes.select(F.col("id").alias(i), F.col("n").alias(n), F.col("registers").alias(r)) for i, n, r in (("hub", "n1", "r1"), ("one", "n2", "r2")))
    pairs = grouped.where("others = 1").join(one, "hub").join(other, "one")
    close = pairs.where(estimate("r1", "r2", "n1", "n2") >= FAR).select("hub", "others")
    groups = grouped.where("others > 1").select("hub", "others").union(close)

    # A group too large for one task is cut into blocks, and every two blocks meet once.
    blocks = F.ceil((F.col("others") + 1) / GROUP_TEXTS)
    placed = members.union(members.select("hub", F.col("hub").alias("id")).distinct()).join(groups, "hub").select(
        "hub", "id", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("own"))
    meeting = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("own")))
    placed = placed.withColumn("with", F.explode(meeting)).select(
        "id", F.xxhash64("hub", F.least("own", "with"), F.greatest("own", "with")).alias("group"))
    bodies = texts.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def compare(group: pa.Table) -> pa.Table:
        ids = group["id"].combine_chunks()
        sets, starts = shingle_sets(group["text"].combine_chunks(), words)
        label = linked_sets(sets, starts, percent)
        linked = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids.take(pa.array(linked)), "b": ids.take(pa.array(label[linked]))})

    kind = texts.schema[key].dataType.simpleString()
    edges = placed.join(bodies, "id").groupBy("group").applyInArrow(compare, f"a {kind}, b {kind}")
    components = connected_components(edges)
    known = classes.select("twin", F.col("id").alias("node")).join(components, "node", "left").select(
        "twin", F.coalesce("component", "node").alias("component"))
    found = sketched.select("id", "n", "twin").join(known, "twin", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
