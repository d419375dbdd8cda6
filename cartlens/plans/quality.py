"""Data-quality views of the cart table: channel spellings, NULL and
distinct profiles, orphan keys, repeated keys and their clean-up, late rows,
value outliers, a wide table for ad hoc work and the session histogram."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.calendar import MICROS_PER_DAY, utc_day, utc_month
from cartlens.functions.labels import channel_of
from cartlens.functions.numeric import money, pct
from cartlens.operators.rates import share_of_total
from cartlens.plans.kpis import is_abandoned, is_completed
from cartlens.schema import CART_COLUMNS, CARTS


def traffic_source_normalized(carts: DataFrame) -> DataFrame:
    """Each stored traffic_source spelling, its channel and its row count."""
    return carts.groupBy(F.col("traffic_source").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select("raw_value", channel_of(F.col("raw_value")).alias("channel"), "rows")


def abandonment_by_channel(carts: DataFrame) -> DataFrame:
    """Abandonment rate per cleaned channel and its share of abandoned carts.
    Spellings are counted first, so the channel mapping runs once per
    distinct spelling."""
    per_spelling = carts.groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("total_carts"), F.sum("abandoned").alias("abandoned_carts")
    )
    per_channel = per_spelling.groupBy(channel_of(F.col("traffic_source")).alias("channel")).agg(
        F.sum("total_carts").cast("bigint").alias("total_carts"),
        F.sum("abandoned_carts").cast("bigint").alias("abandoned_carts"),
    ).withColumn("abandonment_pct", pct(F.col("abandoned_carts"), F.col("total_carts")))
    return share_of_total(per_channel, "abandoned_carts", "share_of_abandoned_pct").orderBy(
        F.desc("abandonment_pct"), F.asc("channel")
    )


def cart_null_profile(carts: DataFrame) -> DataFrame:
    """Per cart column: total rows, NULL rows and exact distinct non-NULL
    values. Each column is read and counted on its own, so that a task holds
    the distinct values of one column only, in the column's own type."""
    def profile(name: str) -> DataFrame:
        per_value = carts.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("_n"))
        # Every column has its row, even if the table is empty.
        return per_value.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("null_rows"),
            F.count("value").alias("distinct_values"),
        ).select(F.lit(name).alias("column_name"), "total_rows", "null_rows", "distinct_values")

    return reduce(DataFrame.unionByName, [profile(f.name) for f in CARTS.fields])


def orphan_carts(carts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Carts the dimension joins lose, and their completed-cart revenue, for
    four reasons: NULL or unknown customer, NULL or unknown product."""
    revenue = F.when(is_completed(), F.col("cart_value"))

    def per_key(key: str) -> DataFrame:
        return carts.groupBy(key).agg(F.count(F.lit(1)).alias("_carts"), F.sum(revenue).alias("_revenue"))

    def lost(key: str, dimension: DataFrame, what: str) -> DataFrame:
        reason = F.when(F.col(key).isNull(), F.lit(f"null_{what}")).otherwise(F.lit(f"unknown_{what}"))
        return per_key(key).join(dimension.select(key), key, "left_anti").select(
            reason.alias("reason"), "_carts", "_revenue")

    found = lost("customer_id", customers, "customer").unionByName(lost("product_id", products, "product"))
    # Every reason has its row, even if no cart is lost to it.
    reasons = [("null_customer",), ("unknown_customer",), ("null_product",), ("unknown_product",)]
    listed = carts.sparkSession.createDataFrame(reasons, "reason string")
    summed = found.groupBy("reason").agg(F.sum("_carts").alias("_carts"), F.sum("_revenue").alias("_revenue"))
    return listed.join(summed, "reason", "left").select(
        "reason",
        F.coalesce("_carts", F.lit(0)).cast("bigint").alias("carts"),
        money(F.coalesce("_revenue", F.lit(0))).alias("revenue"),
    )


def duplicate_cart_keys(carts: DataFrame) -> DataFrame:
    """Cart keys stored on two or more rows: rows, distinct versions of the
    other eight cart columns, and the first and last load time."""
    others = [c for c in CART_COLUMNS if c != "cart_id"]
    versions = carts.where(F.col("cart_id").isNotNull()).groupBy("cart_id", *others).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last")
    )
    return (
        versions.groupBy("cart_id").agg(
            F.sum("_rows").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_versions"),
            F.min("_first").alias("first_loaded_at"),
            F.max("_last").alias("last_loaded_at"),
        ).where(F.col("rows") >= 2)
    )


# Tie-break order among rows loaded at the same time, after loaded_at.
DEDUP_TIE_BREAK = ("cart_value", "abandoned", "items_in_cart", "customer_id", "product_id",
                   "cart_date", "session_minutes", "traffic_source")


def dedup_first_loaded(carts: DataFrame) -> DataFrame:
    """One row per non-NULL cart_id, the first loaded (ties by the columns of
    DEDUP_TIE_BREAK, NULLs last); rows with a NULL cart_id are all kept.

    The choice is a min over a struct, which Spark aggregates partially on
    each partition, so a key repeated many times never gathers in one task.
    """
    fields = [F.col("loaded_at")]
    for c in DEDUP_TIE_BREAK:
        fields += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c)]
    keyed = carts.where(F.col("cart_id").isNotNull()).groupBy("cart_id").agg(
        F.min(F.struct(*fields)).alias("_row")
    )
    winners = keyed.select("cart_id", *[F.col(f"_row.{c}").alias(c) for c in ["loaded_at", *DEDUP_TIE_BREAK]])
    cols = [f.name for f in CARTS.fields]
    return winners.select(*cols).unionByName(carts.where(F.col("cart_id").isNull()).select(*cols))


def cart_events_dedup(carts: DataFrame, out_dir: str) -> DataFrame:
    """Write the table rebuilt by ``dedup_first_loaded`` to ``out_dir`` and
    return it as read back."""
    dedup_first_loaded(carts).write.mode("error").parquet(out_dir)
    return carts.sparkSession.read.parquet(out_dir)


def late_loaded_carts(carts: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per cart month: rows, rows loaded more than ``late_after_days`` days
    after cart_date, their share, and their completed-cart revenue."""
    lag = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("cart_date"))
    late = lag > F.lit(late_after_days * MICROS_PER_DAY)
    return (
        carts.groupBy(utc_month(F.col("cart_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("carts"),
            F.count_if(late).alias("late_carts"),
            F.coalesce(F.sum(F.when(late & is_completed(), F.col("cart_value"))), F.lit(0)).alias("_revenue"),
        )
        .select("month", "carts", "late_carts", pct(F.col("late_carts"), F.col("carts")).alias("late_pct"),
                money(F.col("_revenue")).alias("late_revenue"))
        .orderBy("month")
    )


def exact_quartiles(values: DataFrame, col: str, quantiles=(0.25, 0.75)) -> F.Column:
    """A scalar subquery: the exact linear-interpolation quantiles of
    ``col`` (position 1 + q(n - 1)) as an array of doubles.

    Values are counted per distinct value first, so the exact percentile
    aggregate holds one entry per distinct value, not per row.
    """
    counts = values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    return counts.agg(F.percentile(F.col(col), qs, F.col("_n"))).scalar()


def cart_value_outliers(carts: DataFrame, fence: float = 3.0) -> DataFrame:
    """Cart rows whose value lies beyond ``fence`` interquartile ranges from
    the quartiles, and every negative value, with side 'low' or 'high'."""
    q = exact_quartiles(carts, "cart_value")
    # Between cents, quartiles are multiples of a quarter cent: four decimals hold them exactly.
    q1, q3 = (F.round(q.getItem(i), 4).cast("decimal(22,4)") for i in (0, 1))
    reach = (q3 - q1) * F.lit(Decimal(str(fence)))
    v = F.col("cart_value")
    side = (
        F.when(F.col("cart_value") < 0, F.lit("low"))
        .when(v < q1 - reach, F.lit("low"))
        .when(v > q3 + reach, F.lit("high"))
    )
    return carts.select("cart_id", "customer_id", "cart_value", side.alias("side")).where(
        F.col("side").isNotNull()
    )


ENRICHED_COLUMNS = (
    "cart_id", "customer_id", "product_id", "cart_date", "cart_day", "cart_value", "items_in_cart",
    "session_minutes", "traffic_source", "abandoned", "loaded_at", "age", "gender", "city", "device",
    "product_name", "category",
)


def enrich(carts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every cart row with its customer's and product's attributes (NULL for
    a NULL or unknown key) and its UTC cart_day."""
    return (
        carts.join(customers.select("customer_id", "age", "gender", "city", "device"), "customer_id", "left")
        .join(products.select("product_id", "product_name", "category"), "product_id", "left")
        .withColumn("cart_day", utc_day(F.col("cart_date")))
        .select(*ENRICHED_COLUMNS)
    )


def cart_enriched(carts: DataFrame, customers: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """Write the wide cart table to ``out_dir`` partitioned by cart month
    (cart_month=yyyy-MM), so month-range reads prune partitions; return it as
    read back. Rows are rebalanced by month before the write: files follow the
    size of a month, and adaptive execution splits a large one over tasks."""
    wide = enrich(carts, customers, products).withColumn("cart_month", utc_month(F.col("cart_date")))
    wide.hint("rebalance", F.col("cart_month")).write.mode("error").partitionBy("cart_month").parquet(out_dir)
    return carts.sparkSession.read.parquet(out_dir).select(*ENRICHED_COLUMNS)


def session_minutes_histogram(carts: DataFrame, top: int = 120) -> DataFrame:
    """Carts and abandonment per whole-minute session length: 0..top are
    their own bucket, longer sessions bucket top + 1, negative ones -1."""
    m = F.col("session_minutes")
    bucket = F.when(m < 0, F.lit(-1)).when(m > top, F.lit(top + 1)).otherwise(m).cast("bigint")
    return (
        carts.groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("carts"), F.count_if(is_abandoned()).alias("abandoned_carts"))
        .withColumn("abandonment_pct", pct(F.col("abandoned_carts"), F.col("carts")))
        .orderBy(F.asc_nulls_first("bucket"))
    )


