"""Even shards from sampled splitters.

Records are range-partitioned on a sort key. The boundaries are quantiles of a
sample in which each record is drawn in proportion to its size,
so every range holds about the same number of bytes. A key so frequent that it
would fill much of a shard alone is subdivided by a hash of the record's id.
Whole ranges are then dealt to shards, the largest
first, each to the shard that holds the fewest bytes.
"""

from __future__ import annotations

from heapq import heapreplace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 16
PIECES_PER_SHARD = 16  # a key that holds more than this share of a shard is subdivided


def _unit(*cols: Column) -> Column:
    """A number in [0, 1) that depends on ``cols`` alone, so a task that runs
    again draws the same sample."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 40)) / F.lit(float(1 << 40))


def size_weighted_splitters(records: DataFrame, key: str, size: str, tie: str, ranges: int) -> list[tuple[object, int]]:
    """Boundary keys in order, each with the number of ranges it fills alone.

    The sample has about ``ranges * SAMPLES_PER_RANGE`` keys whatever the
    number of records, so it is small enough for the driver.
    """
    total = records.agg(F.sum(size)).first()[0] or 0
    if not total:
        return []
    draws = F.floor(F.col(size) * F.lit(ranges * SAMPLES_PER_RANGE / total) + _unit(F.lit("draw"), F.col(key), F.col(tie)))
    drawn = records.where(F.col(key).isNotNull()).select(key, draws.alias("_draws")).where("_draws > 0")
    filled: dict[object, int] = {}
    passed = 0
    for k, n in sorted(tuple(r) for r in drawn.collect()):
        crossed = (passed + n) // SAMPLES_PER_RANGE - passed // SAMPLES_PER_RANGE
        if crossed:
            filled[k] = filled.get(k, 0) + crossed
        passed += n
    return list(filled.items())


def _range_of(key: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``: a binary search
    written as a fold over halving steps."""
    if not bounds:
        return F.lit(0)
    steps = [1 << b for b in reversed(range(len(bounds).bit_length()))]
    table = F.lit(bounds)

    def halve(at: Column, step: Column) -> Column:
        ahead = at + step
        return F.when((ahead <= len(bounds)) & (F.get(table, ahead - 1) <= key), ahead).otherwise(at)

    return F.aggregate(F.lit(steps), F.lit(0), halve)


def shard_evenly(records: DataFrame, *, key: str, size: str, tie: str, shards: int = 8, ranges: int = 2048) -> DataFrame:
    """``records`` with their ``shard`` (0 to ``shards`` - 1) and ``slot``
    (position in the shard, without gaps from 0).

    key: column of any sortable type; equal keys stay in one shard unless they
        alone hold more than 1/``PIECES_PER_SHARD`` of it. A NULL key sorts before all others.
    size: column with a positive whole number, the record's weight.
    tie: column that tells records of one key apart. Records equal in key and
        tie get neighbouring slots in any order.

    Shard sizes differ by one small range at most, unless a single record is
    larger than that. An empty table gives an empty table.
    """
    splitters = size_weighted_splitters(records, key, size, tie, ranges)
    fit = max(1, ranges // (shards * PIECES_PER_SHARD))
    parts = [1, *(-(-n // fit) for _, n in splitters)]
    first = [0, *accumulate(parts)]
    at = _range_of(F.col(key), [k for k, _ in splitters])
    share = F.floor(_unit(F.lit("part"), F.col(tie)) * F.get(F.lit(parts), F.col("_range"))).cast("int")
    placed = records.withColumn("_range", at).withColumn("_range", F.get(F.lit(first), F.col("_range")) + share)

    # One row for each range: a few thousand, whatever the number of records.
    totals = placed.groupBy("_range").agg(F.sum(size), F.count("*")).collect()
    shard_of, slots_before = [0] * first[-1], [0] * first[-1]
    least = [(0, shard, 0) for shard in range(shards)]  # bytes, shard, rows: a heap
    for i, held, rows in sorted(totals, key=lambda r: (-r[1], r[0])):
        bytes_, shard_of[i], slots_before[i] = least[0]
        heapreplace(least, (bytes_ + held, shard_of[i], slots_before[i] + rows))

    place = F.row_number().over(Window.partitionBy("_range").orderBy(key, tie)).cast("long")
    return placed.withColumns({
        "shard": F.get(F.lit(shard_of), F.col("_range")),
        "slot": F.get(F.lit(slots_before), F.col("_range")) + place - 1,
    }).drop("_range")
