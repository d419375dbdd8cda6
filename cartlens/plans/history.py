"""What became of a cart: whether and when its customer came back for the
product, and every state that the cart table and the sheet exports have shown it in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.bands import SESSION_BANDS, band
from cartlens.functions.calendar import MICROS_PER_DAY, utc_day
from cartlens.ingest.cells import typed_lines
from cartlens.plans.kpis import is_abandoned, is_completed
from cartlens.plans.quality import DEDUP_TIE_BREAK
from cartlens.schema import CART_COLUMNS


RECOVERY_COLUMNS = ("cart_id", "customer_id", "product_id", "cart_date", "cart_value")


def abandoned_cart_recovery(carts: DataFrame, shown: Sequence[str] = RECOVERY_COLUMNS) -> DataFrame:
    """The ``shown`` columns of each abandoned cart with ``recovered_at``, the first later time at which
    the same customer completed a cart with the same product.

    The next purchase is sought within the cart's day, then among the first
    purchases of later days, so that a customer with very many carts of one
    product is spread over the days.
    """
    pair = ["customer_id", "product_id"]
    has_pair = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    bought_at = F.when(is_completed(), F.col("cart_date"))
    keyed = carts.where(has_pair & (is_abandoned() | is_completed())).select(
        *shown, "abandoned", utc_day(F.col("cart_date")).alias("_day"))

    latest_first = Window.partitionBy(*pair, "_day").orderBy(F.unix_micros("cart_date").desc())
    same_day = keyed.withColumn(
        "_same_day", F.min(bought_at).over(latest_first.rangeBetween(Window.unboundedPreceding, -1))
    ).where(is_abandoned())

    later_days = Window.partitionBy(*pair).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = keyed.groupBy(*pair, "_day").agg(F.min(bought_at).alias("_first")).select(
        *pair, "_day", F.min("_first").over(later_days).alias("_later"))

    found = same_day.join(days, [*pair, "_day"], "left").select(
        *shown, F.coalesce("_same_day", "_later").alias("recovered_at"))
    without_pair = carts.where(~has_pair & is_abandoned()).select(
        *shown, F.lit(None).cast("timestamp").alias("recovered_at"))
    return found.unionByName(without_pair)


def abandoned_cart_recovery_curve(carts: DataFrame) -> DataFrame:
    """How long abandoned carts stay lost, per session-length band: the share
    still lost after each number of days at which some were recovered.

    A cart that isn't recovered yet counts among those at risk for the days it
    could be observed, up to the latest cart_date of the table, and not as lost
    for good (the product-limit estimate).
    """
    known = carts.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    waited = abandoned_cart_recovery(known, ["customer_id", "product_id", "cart_date", "session_minutes"])
    latest = carts.agg(F.max("cart_date")).scalar()
    micros = F.unix_micros(F.coalesce("recovered_at", latest)) - F.unix_micros("cart_date")
    per_wait = waited.groupBy(
        band(F.col("session_minutes"), *SESSION_BANDS).alias("session_band"), F.call_function("div", micros, F.lit(MICROS_PER_DAY)).alias("wait_days"),
    ).agg(F.count(F.lit(1)).alias("_carts"), F.count("recovered_at").alias("recovered"))
    longest_first = Window.partitionBy("session_band").orderBy(F.desc("wait_days"))
    at_risk = per_wait.withColumn("at_risk", F.sum("_carts").over(longest_first)).where("recovered > 0")
    shortest_first = Window.partitionBy("session_band").orderBy("wait_days")
    lost = F.product(1 - F.col("recovered") / F.col("at_risk")).over(shortest_first)
    return at_risk.select("session_band", "wait_days", "at_risk", "recovered", lost.alias("lost_share"))


def cart_versions(carts: DataFrame, exports: DataFrame) -> DataFrame:
    """Every state of each cart with its period of validity.

    A cart's records are its table rows by load time, then its typed sheet
    lines by export and line. A record opens a version if a value differs from
    the record before it; dates are compared by UTC day, since sheets shorten
    them, and an empty traffic source equals a NULL one.
    """
    stored = carts.select(*CART_COLUMNS, F.col("loaded_at").alias("valid_from"),
                          F.lit(None).cast("bigint").alias("_batch"), F.lit(None).cast("bigint").alias("_line"))
    edits = typed_lines(exports).select(*CART_COLUMNS, F.col("exported_at").alias("valid_from"),
                                        F.col("batch_id").alias("_batch"), F.col("row_number").alias("_line"))
    records = stored.unionByName(edits).where(F.col("cart_id").isNotNull())
    order = Window.partitionBy("cart_id").orderBy(
        F.asc_nulls_first("_batch"), F.asc_nulls_first("_line"), "valid_from",
        *[F.asc_nulls_last(c) for c in DEDUP_TIE_BREAK])

    values = {c: F.col(c) for c in CART_COLUMNS if c != "cart_id"}
    values["cart_date"] = utc_day(F.col("cart_date"))
    values["traffic_source"] = F.coalesce("traffic_source", F.lit(""))
    state = F.struct(*[v.alias(c) for c, v in values.items()])
    opening = records.withColumn("_state", state).withColumn("_before", F.lag("_state").over(order)).where(
        ~F.col("_state").eqNullSafe(F.col("_before")))
    return opening.select(
        "cart_id", F.row_number().over(order).cast("bigint").alias("version"),
        *[c for c in CART_COLUMNS if c != "cart_id"], "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def cart_version_history(carts: DataFrame, exports: DataFrame, out_dir: str) -> DataFrame:
    """Write the table of :func:`cart_versions` to ``out_dir``; as read back."""
    cart_versions(carts, exports).write.mode("error").parquet(out_dir)
    return carts.sparkSession.read.parquet(out_dir)
