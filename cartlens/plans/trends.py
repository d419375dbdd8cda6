"""Revenue and abandonment over calendar time. Months are UTC calendar
months of cart_date written yyyy-MM; days are UTC dates. Each plan first
aggregates carts to months or days, so later windows over the calendar see
one row per month, never cart rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.calendar import month_start, utc_day, utc_month
from cartlens.functions.numeric import money, money_pct
from cartlens.operators.rates import rate_by
from cartlens.plans.kpis import completed, is_abandoned, is_completed


def _monthly_revenue(carts: DataFrame) -> DataFrame:
    return completed(carts).groupBy(utc_month(F.col("cart_date")).alias("month")).agg(
        F.sum("cart_value").alias("_revenue")
    )


def revenue_running_total_by_month(carts: DataFrame) -> DataFrame:
    """Monthly completed-cart revenue and its running total."""
    running = F.sum("_revenue").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _monthly_revenue(carts)
        .withColumn("_running", running)
        .select("month", money(F.col("_revenue")).alias("revenue"), money(F.col("_running")).alias("running_revenue"))
        .orderBy("month")
    )


def revenue_month_over_month(carts: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last with a completed
    cart (0 revenue when none), its previous month's revenue and the change
    in percent."""
    monthly = _monthly_revenue(carts)
    span = monthly.agg(
        F.explode(
            F.sequence(month_start(F.min("month")), month_start(F.max("month")), F.expr("INTERVAL 1 MONTH"))
        ).alias("_start")
    ).select(F.substring(F.col("_start").cast("string"), 1, 7).alias("month"))
    # Only a month without a completed cart has revenue 0; one whose carts have no value stays NULL.
    filled = span.join(monthly.withColumn("_sold", F.lit(True)), "month", "left").withColumn(
        "_revenue", F.when(F.col("_sold"), F.col("_revenue")).otherwise(F.lit(0).cast("decimal(28,2)"))
    )
    prev = F.lag("_revenue").over(Window.orderBy("month"))
    return (
        filled.withColumn("_prev", prev)
        .select(
            "month", money(F.col("_revenue")).alias("revenue"), money(F.col("_prev")).alias("previous_revenue"),
            money_pct(F.col("_revenue") - F.col("_prev"), F.col("_prev")).alias("change_pct"),
        )
        .orderBy("month")
    )


def daily_cart_summary(carts: DataFrame) -> DataFrame:
    """Per UTC day: carts, abandoned, completed and completed-cart revenue."""
    return (
        carts.groupBy(utc_day(F.col("cart_date")).alias("cart_day"))
        .agg(
            F.count(F.lit(1)).alias("carts"),
            F.count_if(is_abandoned()).alias("abandoned_carts"),
            F.count_if(is_completed()).alias("completed_carts"),
            money(F.coalesce(F.sum(F.when(is_completed(), F.col("cart_value"))), F.lit(0))).alias("revenue"),
        )
        .orderBy("cart_day")
    )


def revenue_by_source_month(carts: DataFrame) -> DataFrame:
    """Completed carts and revenue per (stored traffic_source, month)."""
    return (
        completed(carts)
        .groupBy("traffic_source", utc_month(F.col("cart_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("completed_carts"), money(F.sum("cart_value")).alias("revenue"))
        .orderBy("month", "traffic_source")
    )


def abandonment_rate_by_month(carts: DataFrame) -> DataFrame:
    """Abandonment rate per UTC month of cart_date."""
    return rate_by(carts, [utc_month(F.col("cart_date")).alias("month")]).orderBy("month")


def revenue_as_of_load_month(carts: DataFrame) -> DataFrame:
    """Monthly revenue as known at the end of each load month: for each
    as_of_month (first to last month of loaded_at) and cart month, the
    revenue of completed rows loaded by then.

    Revenue is summed per (cart month, load month) first; each cart month
    then gets the load months from its first load to the last, and a running
    sum over them gives the restated figure."""
    done = completed(carts)
    per = done.groupBy(
        utc_month(F.col("cart_date")).alias("month"), utc_month(F.col("loaded_at")).alias("as_of_month")
    ).agg(F.sum("cart_value").alias("_revenue"), F.count(F.lit(1)).alias("_rows"))
    last_load = per.agg(F.max("as_of_month")).scalar()
    spans = per.groupBy("month").agg(F.min("as_of_month").alias("_first")).select(
        "month",
        F.explode(
            F.sequence(month_start(F.col("_first")), month_start(last_load), F.expr("INTERVAL 1 MONTH"))
        ).alias("_start"),
    ).select("month", F.substring(F.col("_start").cast("string"), 1, 7).alias("as_of_month"))
    w = Window.partitionBy("month").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.join(per, ["month", "as_of_month"], "left")
        .withColumn("_running", F.sum("_revenue").over(w))
        .select("as_of_month", "month", money(F.col("_running")).alias("revenue"))
        .orderBy("as_of_month", "month")
    )
