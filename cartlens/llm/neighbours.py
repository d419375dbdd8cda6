"""Nearest vectors with an inverted multi-index.

Each vector is cut in two halves and each half is given its nearest of K
centroids, so the index has K * K cells. A query visits cells by the summed
distance to their two centroids, nearest first, until they hold enough
vectors. Neighbouring cells lie together in one part of the index, and a query is
sent once to each part with a cell that it visits, to be compared with all vectors there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import work_root

SAMPLE_VECTORS = 20_000  # vectors, in expectation, that the centroids are learned from
CELL_VECTORS = 200  # wanted mean size of a cell
MAX_CENTROIDS = 128  # for each half; beyond 3 million vectors cells grow instead
CANDIDATES = 2_000  # vectors that a query is compared with at least
RECALL = 0.95  # share of true neighbours to find, by which the number of candidates is set
PARTS = 32  # of the index, at least, if it has vectors enough
PART_NUMBERS = 4_000_000  # numbers in the vectors, or in the queries, that one task compares at a time
SCORES = 2_000_000  # distances held at a time


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(part, centres).argmin(1) for part in np.array_split(x, len(x) // 4096 + 1)])


def _centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's rounds from evenly picked rows; a centroid without rows stays."""
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(x, centres)
        sums, n = np.zeros_like(centres), np.bincount(own, minlength=k)
        np.add.at(sums, own, x)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def _share_to_visit(sample: np.ndarray, books: list[np.ndarray], k: int) -> float:
    """The share of all vectors that a query must visit to meet ``RECALL`` of
    its true neighbours, measured with up to 200 queries within the sample."""
    half = len(books[0][0])
    first, second = _nearest(sample[:, :half], books[0]), _nearest(sample[:, half:], books[1])
    shares = []
    for asked in sample[np.linspace(0, len(sample) - 1, min(200, len(sample))).astype(int)]:
        visit = _distances(asked[None, :half], books[0])[0, first] + _distances(asked[None, half:], books[1])[0, second]
        true = np.argsort(_distances(asked[None], sample)[0])[1 : k + 1]  # the first is the query itself
        shares.append(np.searchsorted(np.sort(visit), visit[true], "right") / len(sample))
    shares = np.concatenate(shares)
    return float(np.quantile(shares, RECALL)) if len(shares) else 1.0


def _nearest_of_part(q: np.ndarray, own: np.ndarray, x: np.ndarray, names: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its place, and the places and distances of its ``k`` nearest in ``x``."""
    squares, step = (x**2).sum(1), max(1, SCORES // len(x))
    for start in range(0, len(q), step):
        asked = q[start : start + step]
        rough = squares - 2 * asked @ x.T + (asked**2).sum(1)[:, None]
        if not np.isfinite(rough).all():  # numbers so large that their squares overflow
            rough = np.stack([((x - a) ** 2).sum(1) for a in asked])
        rough[names[None, :] == own[start : start + step, None]] = np.inf
        bound = np.partition(rough, k - 1, axis=1)[:, k - 1] if len(x) > k else np.full(len(asked), np.inf)
        # The product rounds a little, so what it puts near the bound is measured exactly.
        bound = bound + 1e-10 * (squares.max() + (asked**2).sum(1))
        for i, a in enumerate(asked):
            at = np.flatnonzero((rough[i] <= bound[i]) & (names != own[start + i]))
            score = np.sqrt(((x[at] - a) ** 2).sum(1))
            best = np.lexsort((names[at], score))[:k]
            yield np.full(len(best), start + i), at[best], score[best]


def nearest_neighbours(vectors: DataFrame, is_query, *, key: str = "vec_id", vector: str = "embedding", k: int = 10,
                       candidates: int = CANDIDATES) -> DataFrame:
    """The ``k`` nearest vectors of each row that ``is_query`` picks: columns
    query_id, rank (from 1), vec_id and score, the Euclidean distance.

    A row is never its own neighbour; ties go to the smaller key. Vectors that
    are NULL, zero, or hold a NULL or non-finite number take no part. Vectors of
    different lengths have no distance, so each length has a search of its own.
    With ``candidates`` vectors or fewer it is exact. Rows that repeat key and
    vector count once.
    """
    numbers = F.col(vector).cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    usable = vectors.where(F.col(key).isNotNull() & sound).select(F.col(key).alias("id"), numbers.alias("v"), is_query.alias("asks"))
    kind = vectors.schema[key].dataType.simpleString()
    out = f"query_id {kind}, rank int, vec_id {kind}, score double"
    work_root(vectors.sparkSession)
    lengths = usable.groupBy(F.size("v").alias("n")).agg(F.count("*"), F.count_if("asks")).orderBy("n").collect()
    found = [_nearest_of_length(usable.where(F.size("v") == n), n, rows, asked, k, candidates, out) for n, rows, asked in lengths]
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], out)


def _nearest_of_length(usable: DataFrame, size: int, rows: int, asked: int, k: int, candidates: int, out: str) -> DataFrame:
    """:func:`nearest_neighbours` of ``asked`` queries among ``rows`` vectors of ``size`` numbers."""
    spark = usable.sparkSession
    drawn = usable.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) < SAMPLE_VECTORS / rows).select("v").toArrow()["v"].combine_chunks()
    sample = _matrix(drawn) if len(drawn) else np.zeros((1, size))
    half, centroids = size // 2, max(1, min(MAX_CENTROIDS, len(sample), round((rows / CELL_VECTORS) ** 0.5)))
    books = [_centroids(np.ascontiguousarray(x), centroids) for x in (sample[:, :half], sample[:, half:])]
    wanted = max(candidates, int(rows * _share_to_visit(sample, books, k)))
    shared = spark.sparkContext.broadcast(books)

    @F.arrow_udf("int")
    def cell_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first, second = shared.value
        for column in columns:
            x = _matrix(column) if len(column) else np.zeros((0, size))
            yield pa.array((_distances(x[:, :half], first).argmin(1) * centroids + _distances(x[:, half:], second).argmin(1)).astype(np.int32))

    # Of equal vectors only the k + 1 smallest keys can be among any row's nearest.
    twin = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    index = usable.select("id", "v").distinct().withColumn("twin", twin).where(F.col("twin") <= k + 1).select("id", "v", cell_of("v").alias("cell")).checkpoint()
    counted = index.groupBy("cell").count().toArrow()
    sizes = np.zeros(centroids**2, np.int64)
    sizes[counted["cell"].to_numpy()] = counted["count"].to_numpy()
    # Vectors in the order of their cells, cut into parts of equal length; a large cell has several.
    most = max(1, PART_NUMBERS // max(1, size))
    length = min(most, max(candidates, -(-rows // PARTS)))
    held = spark.sparkContext.broadcast((sizes, np.cumsum(sizes) - sizes))

    @F.arrow_udf("int")
    def part_of(cell: pa.Array, mark: pa.Array) -> pa.Array:
        sizes, starts = held.value
        cell = cell.to_numpy()
        return pa.array(((starts[cell] + mark.to_numpy() % np.maximum(sizes[cell], 1)) // length).astype(np.int32))

    @F.arrow_udf("array<int>")
    def parts_to_visit(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (first, second), (sizes, starts) = shared.value, held.value
        filled = np.flatnonzero(sizes)
        low, high = starts[filled] // length, (starts[filled] + sizes[filled] - 1) // length

        def visited(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            order = np.argsort((a[:, None] + b[None, :]).ravel()[filled], kind="stable")
            cells = order[: np.searchsorted(np.cumsum(sizes[filled][order]), wanted) + 1]
            edges = np.zeros(high[-1] + 2, np.int64)
            np.add.at(edges, low[cells], 1)
            np.add.at(edges, high[cells] + 1, -1)
            return np.flatnonzero(np.cumsum(edges)[:-1]).astype(np.int32)

        for column in columns:
            x = _matrix(column) if len(column) else np.zeros((0, size))
            yield pa.array([visited(a, b) for a, b in zip(_distances(x[:, :half], first), _distances(x[:, half:], second))], pa.list_(pa.int32()))

    # Queries too many for one task are dealt into shares, and each meets every part.
    shares = max(1, -(-asked // most))
    queries = usable.where("asks").select("id", "v").distinct().select(
        "id", "v", F.explode(parts_to_visit("v")).alias("part"), F.pmod(F.xxhash64("id"), F.lit(shares)).alias("share"), F.lit(True).alias("asks"))
    found = index.select("id", "v", part_of("cell", F.xxhash64("id")).alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"),
                         F.lit(False).alias("asks"))

    def compare(group: pa.Table) -> pa.Table:
        queries, found = group.filter(group["asks"]), group.filter(pc.invert(group["asks"]))
        ask, ids = queries["id"].combine_chunks(), found["id"].combine_chunks()
        rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(ask) and len(ids):
            q, x = _matrix(queries["v"].combine_chunks()), _matrix(found["v"].combine_chunks())
            rows = list(_nearest_of_part(q, ask.to_numpy(zero_copy_only=False), x, ids.to_numpy(zero_copy_only=False), k))
        i, at, score = (np.concatenate(c) for c in zip(*rows)) if rows else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query_id": ask.take(pa.array(i)), "vec_id": ids.take(pa.array(at)), "score": score})

    met = queries.unionByName(found).groupBy("part", "share").applyInArrow(compare, out.replace("rank int, ", ""))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
