"""Approximate and order-statistic summaries that stay cheap on very large
tables: mergeable sketches and per-value counts instead of full sorts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# HLL sketch size: 2^14 registers, about 0.8% relative standard error; small
# groups stay in the sketch's exact coupon mode.
HLL_LG_K = 14


def approx_distinct_customers_by_source(carts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Rows and the HLL estimate of distinct customers per stored
    traffic_source. Sketches are built per partition and merged."""
    return carts.groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer_id"), lg_k)).alias("approx_customers"),
    )


# Quantiles of cart_value reported by cart_value_quantiles.
VALUE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def cart_value_quantiles(carts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of cart_value (rank error at most n/accuracy),
    from Spark's mergeable quantile summaries."""
    qs = F.array(*[F.lit(q) for q in VALUE_QUANTILES])
    none = F.array(*[F.lit(None).cast("double") for _ in VALUE_QUANTILES])  # for a table without values
    values = carts.agg(F.percentile_approx(F.col("cart_value").cast("double"), qs, accuracy).alias("_v"))
    return values.select(
        F.posexplode(F.arrays_zip(qs.alias("quantile"), F.coalesce("_v", none).alias("value"))).alias("_i", "_q")
    ).select(F.col("_q.quantile").alias("quantile"), F.col("_q.value").alias("cart_value"))


def _frequent_in_partition(eps: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pd.Series(dtype="int64", index=pd.Index([], dtype="int64"))
        rows = 0
        for batch in batches:
            rows += batch.num_rows
            # NULLs go before pandas sees the ids: it would turn them into floats.
            ids = pd.Series(batch["customer_id"].drop_null().to_numpy(zero_copy_only=False), dtype="int64")
            counts = counts.add(ids.value_counts(), fill_value=0)
        keep = counts[counts > eps * rows]
        yield pa.record_batch({
            "customer_id": pa.array([*keep.index.tolist(), None], pa.int64()),
            "count": pa.array([*keep.astype("int64").tolist(), rows], pa.int64()),
        })

    return run


def approx_heavy_customers(carts: DataFrame, min_share: float = 0.01, eps: float = 0.0005) -> DataFrame:
    """Customers with at least ``min_share`` of all rows, in one pass.

    Each partition counts its customers and keeps only those above
    ``eps`` of its own rows, plus its row count (as the NULL customer), so
    at most 1/eps candidates per partition are shuffled. A customer's merged
    count undercounts by at most eps * n, so keeping merged counts of at
    least (min_share - eps) * n keeps every customer at min_share and none
    below min_share - eps; each reported count is within eps * n.
    """
    per_partition = carts.select("customer_id").mapInArrow(
        _frequent_in_partition(eps), "customer_id long, count long"
    )
    merged = per_partition.groupBy("customer_id").agg(F.sum("count").alias("approx_carts"))
    n = merged.where(F.col("customer_id").isNull()).agg(F.sum("approx_carts")).scalar()
    return (
        merged.where(F.col("customer_id").isNotNull())
        .where(F.col("approx_carts") >= n * F.lit(min_share - eps))
        .select("customer_id", F.col("approx_carts").cast("bigint").alias("approx_carts"))
        .orderBy(F.desc("approx_carts"), F.asc("customer_id"))
    )


def session_minutes_median_by_outcome(carts: DataFrame) -> DataFrame:
    """Carts and exact quartiles of session_minutes per stored flag value.

    Rows are counted per (flag, minutes) first, so the exact percentile
    aggregate holds one entry per distinct session length."""
    per = carts.groupBy("abandoned", "session_minutes").agg(F.count(F.lit(1)).alias("_n"))
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    return per.groupBy("abandoned").agg(
        F.sum("_n").cast("bigint").alias("carts"),
        F.percentile(F.col("session_minutes"), qs, F.col("_n")).alias("_q"),
    ).select(
        "abandoned", "carts", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("p75"),
    )
