"""Jobs over a folder of cart tables: each takes a SparkSession and the
folder holding ``cart_events.parquet``, ``cart_sheet_exports.parquet``,
``customers.parquet`` and ``products.parquet``, and returns the result
DataFrame of one query."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.ingest import cells, merge
from cartlens.ingest.dimensions import load_dimensions
from cartlens.ingest.drift import schema_drift
from cartlens.ingest.kpi_store import KpiStore
from cartlens.plans import approx, attribution, baskets, customers, history, kpis, models, products, quality, segments, trends, views
from cartlens.session import resumable_folder, run_folder, work_root
from cartlens.sources.tables import CartTables

Job = Callable[[SparkSession, str], DataFrame]

_TABLE_OF = {
    "carts": "cart_events",
    "customers": "customers",
    "products": "products",
    "exports": "cart_sheet_exports",
}


def over_tables(fn: Callable[..., DataFrame], *inputs: str) -> Job:
    """Wrap ``fn(*tables)`` as a job reading ``inputs`` from a folder."""

    def job(spark: SparkSession, root: str) -> DataFrame:
        tables = CartTables(spark, root)
        return fn(*[tables.table(_TABLE_OF[i]) for i in inputs])

    job.__module__ = __name__
    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


abandonment_rate = over_tables(kpis.abandonment_rate, "carts")
abandonment_by_session_length = over_tables(kpis.abandonment_by_session_length, "carts")
abandonment_by_device = over_tables(kpis.abandonment_by_device, "carts", "customers")
gross_revenue = over_tables(kpis.gross_revenue, "carts")
abandonment_by_cart_value = over_tables(kpis.abandonment_by_cart_value, "carts")
abandonment_by_traffic_source = over_tables(kpis.abandonment_by_traffic_source, "carts")
customers_by_device_gender = over_tables(kpis.customers_by_device_gender, "customers")
revenue_by_category = over_tables(kpis.revenue_by_category, "carts", "products")
top_products_by_revenue = over_tables(kpis.top_products_by_revenue, "carts", "products")
top_products_by_units = over_tables(kpis.top_products_by_units, "carts", "products")
avg_cart_value = over_tables(kpis.avg_cart_value, "carts")
avg_session_minutes = over_tables(kpis.avg_session_minutes, "carts")
avg_items_per_cart = over_tables(kpis.avg_items_per_cart, "carts")
city_summary = over_tables(kpis.city_summary, "carts", "customers")
revenue_by_device = over_tables(kpis.revenue_by_device, "carts", "customers")
revenue_by_month = over_tables(kpis.revenue_by_month, "carts")
traffic_source_summary = over_tables(kpis.traffic_source_summary, "carts")


# Sheet export typing and the insert-only merge.

cart_sheet_typed = over_tables(cells.typed_lines, "exports")
cart_sheet_rejects = over_tables(cells.rejected_cells, "exports")
cart_key_guard = over_tables(cells.key_guard, "exports")
cart_staging_snapshot = over_tables(cells.staging_snapshot, "exports")
cart_sheet_ignored_edits = over_tables(merge.ignored_edits, "carts", "exports")


def _merge_table(spark: SparkSession, root: str, job: str, folder: str | None = None) -> merge.MergeTable:
    folder = folder or run_folder(spark, job)
    table = merge.MergeTable(spark, folder, name=f"{job}_{os.path.basename(folder)}")
    return merge.create_table(table, CartTables(spark, root).carts)


def _merged(spark: SparkSession, root: str, job: str) -> merge.MergeTable:
    return merge.merge_exports(_merge_table(spark, root, job), CartTables(spark, root).exports)


def cart_sheet_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge every export, in batch_id order, into cart_events; the merged
    cart table. New rows are written under the work root."""
    return _merged(spark, root, "cart_sheet_merge").table()


def cart_sheet_merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines read, lines staged and carts inserted per merged export."""
    return _merged(spark, root, "cart_sheet_merge_counts").counts()


def cart_sheet_merge_restart(spark: SparkSession, root: str) -> DataFrame:
    """Merge all exports in a folder that belongs to the given tables, so that
    the job, stopped and started again, skips what it has recorded. The merged
    table."""
    job = "cart_sheet_merge_restart"
    inputs = [os.path.join(root, f"{name}.parquet") for name in ("cart_events", "cart_sheet_exports")]
    table = _merge_table(spark, root, job, resumable_folder(spark, job, *inputs))
    return merge.merge_exports(table, CartTables(spark, root).exports).table()


def cart_export_withdrawal(spark: SparkSession, root: str) -> DataFrame:
    """Merge every export, then take the first one back; the cart table as if
    that export had never arrived."""
    exports = CartTables(spark, root).exports
    table = _merged(spark, root, "cart_export_withdrawal")
    first = exports.agg(F.min("batch_id")).first()[0]
    return (table if first is None else merge.withdraw_export(table, exports, first)).table()


def merge_table_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Merge every export, then rewrite the merged rows into few files as a new
    version of the table; that version's rows."""
    return merge.compact(_merged(spark, root, "merge_table_compaction")).table()


def sheet_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """The column types of each worksheet export, and how many cells the cart
    table would refuse."""
    return schema_drift(CartTables(spark, root).table("cart_sheet_files"))


def dimension_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Load customers and products as catalog tables under their declared
    schemas; rows, distinct keys and NULL keys per table."""
    tables = CartTables(spark, root)
    return load_dimensions(spark, tables.customers, tables.products, run_folder(spark, "dimensions"))


def kpi_view_registration(spark: SparkSession, root: str) -> DataFrame:
    """Register the seventeen KPI views over catalog tables for the cart,
    customer and product tables; the row count of each view."""
    tables = CartTables(spark, root)
    folder = run_folder(spark, "kpi_views")
    load_dimensions(spark, tables.customers, tables.products, folder).collect()
    carts = _merge_table(spark, root, "kpi_carts", folder)
    names = views.register_views(spark, carts.table(), spark.table("customers"), spark.table("products"))
    return views.view_row_counts(spark, names)


def kpi_view_publication(spark: SparkSession, root: str) -> DataFrame:
    """Publish the KPIs as lasting views over the cart table, merge every sheet
    export into it, and read the views in another session: rows and total of each."""
    tables = CartTables(spark, root)
    folder = run_folder(spark, "kpi_publication")
    database = f"kpis_{os.path.basename(folder)}"
    load_dimensions(spark, tables.customers, tables.products, folder).collect()
    table = _merge_table(spark, root, "kpi_published", folder)
    here = spark.catalog.currentDatabase()
    merge.define_view(table, f"{table.name}_merged", f"parquet.`{os.path.join(root, 'cart_events.parquet')}`")
    views.publish_views(spark, database, f"{here}.{table.name}_merged", f"{here}.customers", f"{here}.products")
    merge.merge_exports(table, tables.exports)
    seen = views.published_totals(spark.newSession(), database)
    return spark.createDataFrame(seen.collect(), seen.schema)  # one row per view


def kpi_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Keep the stored KPIs current while exports are merged one after the other
    and the first is withdrawn; the KPIs before, after the merges and at the end."""
    tables = CartTables(spark, root)
    folder = run_folder(spark, "kpi_incremental_refresh")
    table = _merge_table(spark, root, "kpi_incremental", folder)
    store = KpiStore(spark, os.path.join(folder, "kpis"))

    def published() -> DataFrame:
        return store.publish(tables.customers, tables.products)

    store.refresh(table)
    moments = dict.fromkeys(("loaded", "merged", "withdrawn"), published())
    exports = merge.export_ids(tables.exports)
    for batch_id in exports:
        merge.merge_exports(table, tables.exports.where(F.col("batch_id") == batch_id))
        store.refresh(table)
    if exports:
        moments["merged"] = published()
        merge.withdraw_export(table, tables.exports, exports[0])
        store.refresh(table)
        moments["withdrawn"] = published()
    parts = [kpis.select(F.lit(moment).alias("moment"), "*") for moment, kpis in moments.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """Compute all seventeen KPIs over one read of the tables and publish
    them as Parquet under a new folder; the row count of each."""
    tables = CartTables(spark, root)
    return views.publish_report(spark, tables.carts, tables.customers, tables.products,
                                run_folder(spark, "kpi_report"))


# Customers.
customer_cart_summary = over_tables(customers.customer_cart_summary, "carts")
customer_rfm_scores = over_tables(customers.customer_rfm_scores, "carts")
customer_cohort_retention = over_tables(customers.customer_cohort_retention, "carts")
repeat_buyer_share = over_tables(customers.repeat_buyer_share, "carts")
heavy_customers = over_tables(customers.heavy_customers, "carts")
customers_without_carts = over_tables(customers.customers_without_carts, "carts", "customers")
customer_labels_normalized = over_tables(customers.customer_labels_normalized, "customers")
customer_first_channel = over_tables(customers.customer_first_channel, "carts")
customer_days_between_carts = over_tables(customers.customer_days_between_carts, "carts")
active_customers_30_days = over_tables(customers.active_customers_30_days, "carts")
new_vs_returning_by_month = over_tables(customers.new_vs_returning_by_month, "carts")
top_customers_by_revenue = over_tables(customers.top_customers_by_revenue, "carts")

# Products and categories.
product_summary = over_tables(products.product_summary, "carts", "products")
products_never_sold = over_tables(products.products_never_sold, "carts", "products")
product_labels_normalized = over_tables(products.product_labels_normalized, "products")
top_products_overall = over_tables(products.top_products_overall, "carts", "products")
revenue_rollup_category_product = over_tables(products.revenue_rollup_category_product, "carts", "products")
avg_completed_value_by_category = over_tables(products.avg_completed_value_by_category, "carts", "products")
category_share_within_device = over_tables(
    products.category_share_within_device, "carts", "customers", "products"
)
category_revenue_share = over_tables(products.category_revenue_share, "carts", "products")
revenue_by_category_month = over_tables(products.revenue_by_category_month, "carts", "products")
abandonment_by_category = over_tables(products.abandonment_by_category, "carts", "products")

# Journeys and baskets.
channel_attribution = over_tables(attribution.channel_attribution, "carts")
product_sets_bought_together = over_tables(baskets.product_sets_bought_together, "carts")


def product_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each buying customer that they haven't bought yet."""
    work_root(spark)  # names the folder for the fit's checkpoints
    return baskets.product_suggestions(CartTables(spark, root).carts)


# Data quality.
traffic_source_normalized = over_tables(quality.traffic_source_normalized, "carts")
abandonment_by_channel = over_tables(quality.abandonment_by_channel, "carts")
cart_null_profile = over_tables(quality.cart_null_profile, "carts")
orphan_carts = over_tables(quality.orphan_carts, "carts", "customers", "products")
duplicate_cart_keys = over_tables(quality.duplicate_cart_keys, "carts")
late_loaded_carts = over_tables(quality.late_loaded_carts, "carts")
cart_value_outliers = over_tables(quality.cart_value_outliers, "carts")
session_minutes_histogram = over_tables(quality.session_minutes_histogram, "carts")


def cart_events_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the cart table with one row per cart key (first loaded wins)
    in a new folder under the work root."""
    return quality.cart_events_dedup(CartTables(spark, root).carts, run_folder(spark, "cart_events_dedup"))


def cart_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide cart table, partitioned by cart month, in a new folder
    under the work root."""
    t = CartTables(spark, root)
    return quality.cart_enriched(t.carts, t.customers, t.products, run_folder(spark, "cart_enriched"))


# Cart histories.
abandoned_cart_recovery = over_tables(history.abandoned_cart_recovery, "carts")
abandoned_cart_recovery_curve = over_tables(history.abandoned_cart_recovery_curve, "carts")


def cart_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every state of each cart, with its period of validity, in a new
    folder under the work root."""
    t = CartTables(spark, root)
    return history.cart_version_history(t.carts, t.exports, run_folder(spark, "cart_version_history"))


# Calendar trends.
revenue_running_total_by_month = over_tables(trends.revenue_running_total_by_month, "carts")
revenue_month_over_month = over_tables(trends.revenue_month_over_month, "carts")
daily_cart_summary = over_tables(trends.daily_cart_summary, "carts")
revenue_by_source_month = over_tables(trends.revenue_by_source_month, "carts")
abandonment_rate_by_month = over_tables(trends.abandonment_rate_by_month, "carts")
revenue_as_of_load_month = over_tables(trends.revenue_as_of_load_month, "carts")

# Segments and tests.
abandonment_rate_by_session_band = over_tables(segments.abandonment_rate_by_session_band, "carts")
abandonment_rate_by_session_band_and_device = over_tables(
    segments.abandonment_rate_by_session_band_and_device, "carts", "customers")
abandonment_by_device_and_source = over_tables(segments.abandonment_by_device_and_source, "carts", "customers")
abandonment_by_city = over_tables(segments.abandonment_by_city, "carts", "customers")
abandonment_by_age_band = over_tables(segments.abandonment_by_age_band, "carts", "customers")
abandonment_by_items_in_cart = over_tables(segments.abandonment_by_items_in_cart, "carts")
abandonment_cube_device_source = over_tables(segments.abandonment_cube_device_source, "carts", "customers")
abandonment_segment_chi_square = over_tables(segments.abandonment_segment_chi_square, "carts", "customers")
abandonment_rate_intervals = over_tables(segments.abandonment_rate_intervals, "carts")

# Approximate summaries.
approx_distinct_customers_by_source = over_tables(approx.approx_distinct_customers_by_source, "carts")
cart_value_quantiles = over_tables(approx.cart_value_quantiles, "carts")
approx_heavy_customers = over_tables(approx.approx_heavy_customers, "carts")
session_minutes_median_by_outcome = over_tables(approx.session_minutes_median_by_outcome, "carts")

# Models.
abandonment_logistic_fit = over_tables(models.abandonment_logistic_fit, "carts")
abandonment_model = over_tables(models.abandonment_model, "carts", "customers")
abandonment_driver_ranking = over_tables(models.abandonment_driver_ranking, "carts", "customers")
customer_segments = over_tables(models.customer_segments, "carts")
