"""Rates and shares over grouped carts.

``rate_by`` counts rows and sums the 0/1 flag per segment. A NULL flag counts
in the row total but in neither outcome, so the rate is a flag sum over a row
count, not ``avg(flag)``. Grand totals for shares come from a scalar subquery
over the aggregated rows, so no step moves unaggregated rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.numeric import pct


def with_rate(df: DataFrame, part: str = "abandoned_carts", whole: str = "total_carts",
              out: str = "abandonment_pct") -> DataFrame:
    """Add ``out`` = 100 * part / whole, exactly rounded to two decimals."""
    return df.withColumn(out, pct(F.col(part), F.col(whole)))


def rate_by(df: DataFrame, keys: Sequence[str | Column], flag: str = "abandoned") -> DataFrame:
    """Per segment: total_carts (rows), abandoned_carts (sum of the non-NULL
    flags) and abandonment_pct. With no keys, one row over all of ``df``."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_carts"),
        F.sum(F.col(flag)).cast("bigint").alias("abandoned_carts"),
    )
    return with_rate(agg)


def rate_from_counts(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """``rate_by`` over rows that already carry partial total_carts and
    abandoned_carts, such as per-customer counts joined to a dimension."""
    agg = df.groupBy(*keys).agg(
        F.sum("total_carts").cast("bigint").alias("total_carts"),
        F.sum("abandoned_carts").cast("bigint").alias("abandoned_carts"),
    )
    return with_rate(agg)


def share_of_total(df: DataFrame, measure: str, out: str) -> DataFrame:
    """Add ``out`` = 100 * measure / (sum of measure over all rows of df).

    NULL when the grand total is 0 or NULL. The total is a scalar subquery
    over ``df`` itself. It reads every column of ``df``, so that its shuffle is
    the same as that of the rows and Spark runs it, and the scan below, once.
    """
    full_rows = F.call_function("count", *[F.col(c) for c in df.columns])
    total = df.agg(F.struct(F.sum(F.col(measure)).alias("total"), full_rows.alias("rows"))).scalar().getField("total")
    return (
        df.withColumn("_grand_total", total)
        .withColumn(out, pct(F.col(measure), F.col("_grand_total")))
        .drop("_grand_total")
    )


def share_within(df: DataFrame, keys: Sequence[str], measure: str, out: str) -> DataFrame:
    """Add ``out`` = 100 * measure / (sum of measure over rows with the same
    keys). A window over already aggregated rows, partitioned by the keys."""
    total = F.sum(F.col(measure)).over(Window.partitionBy(*keys))
    return df.withColumn(out, pct(F.col(measure), total))
