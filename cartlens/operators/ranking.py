"""Top-k selection with positions that are never shared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them
    1..k. The order must end in a unique tie-break so positions are stable.

    Spark turns the row number filter into a WindowGroupLimit, which keeps at
    most k rows per group on each partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_position", F.row_number().over(w))
    return ranked.where(F.col("_position") <= k).withColumn(
        position, F.col("_position").cast("bigint")
    ).drop("_position")


def top_k_overall(df: DataFrame, order: Sequence[Column], k: int,
                  position: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, numbered 1..k.

    The limit keeps k rows per partition and merges those (a take-ordered
    plan), so only k rows per partition ever leave their task.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(position, F.row_number().over(w).cast("bigint"))
