"""Product and category analytics. Carts are summed per product_id before
the product catalog is joined, so the join sees one row per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.calendar import utc_month
from cartlens.functions.labels import blank_to_null
from cartlens.functions.numeric import money, money_pct, money_ratio, pct
from cartlens.operators.rates import rate_from_counts, share_of_total
from cartlens.operators.ranking import top_k_overall
from cartlens.plans.kpis import completed, is_abandoned, is_completed, revenue_per_key


def _with_product(carts: DataFrame) -> DataFrame:
    return carts.where(F.col("product_id").isNotNull())


def product_summary(carts: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product_id with carts: its category (NULL if unknown),
    carts, abandonment rate, units sold and revenue of completed carts."""
    per = _with_product(carts).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(is_abandoned()).alias("_abandoned"),
        F.coalesce(F.sum(F.when(is_completed(), F.col("items_in_cart"))), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum(F.when(is_completed(), F.col("cart_value"))), F.lit(0)).alias("_revenue"),
    )
    return per.join(products.select("product_id", "category"), "product_id", "left").select(
        "product_id", "category", "carts",
        pct(F.col("_abandoned"), F.col("carts")).alias("abandonment_pct"),
        "units_sold", money(F.col("_revenue")).alias("revenue"),
    )


def products_never_sold(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog products in no completed cart, with their cart count."""
    sold = completed(_with_product(carts)).select("product_id").distinct()
    per = _with_product(carts).groupBy("product_id").agg(F.count(F.lit(1)).alias("_carts"))
    return (
        products.join(sold, "product_id", "left_anti")
        .join(per, "product_id", "left")
        .select("product_id", "product_name", "category", "price",
                F.coalesce(F.col("_carts"), F.lit(0)).alias("carts"))
    )


def canonical_spelling(df: DataFrame, col: str) -> DataFrame:
    """Map each trimmed value of ``col`` (column ``_value``) to the most
    frequent trimmed spelling among values equal after case folding; ties go
    to the smallest string. Returns columns _key and _canonical."""
    spellings = (
        df.select(blank_to_null(F.col(col)).alias("_value"))
        .where(F.col("_value").isNotNull())
        .groupBy(F.lower(F.col("_value")).alias("_key"), "_value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = Window.partitionBy("_key").orderBy(F.desc("_n"), F.asc("_value"))
    return (
        spellings.withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") == 1)
        .select("_key", F.col("_value").alias("_canonical"))
    )


def product_labels_normalized(products: DataFrame) -> DataFrame:
    """Products with trimmed, single-spaced names and one spelling per
    category (the most frequent one, ties to the smallest)."""
    name = blank_to_null(F.regexp_replace(F.col("product_name"), r"\s+", " "))
    keyed = products.withColumn("_key", F.lower(blank_to_null(F.col("category"))))
    return keyed.join(canonical_spelling(products, "category"), "_key", "left").select(
        "product_id", name.alias("product_name"), F.col("_canonical").alias("category"), "price"
    )


def top_products_overall(carts: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest completed-cart revenue."""
    per = revenue_per_key(carts, "product_id").join(
        products.select("product_id", "product_name", "category"), "product_id"
    )
    top = top_k_overall(per, [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], k)
    return top.select(
        "position", "product_id", "product_name", "category", money(F.col("revenue")).alias("revenue")
    ).orderBy("position")


def revenue_rollup_category_product(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product, per category and overall, with a level column
    that tells a subtotal from a stored NULL."""
    per = revenue_per_key(carts, "product_id").join(products.select("product_id", "category"), "product_id")
    per = per.select("category", "product_id", "revenue")
    # One more row without a product, so that an empty table still has its overall row.
    none = carts.sparkSession.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in per.schema))
    rolled = per.withColumn("_real", F.lit(1)).union(none.withColumn("_real", F.lit(None).cast("int"))).rollup("category", "product_id").agg(
        F.sum("revenue").alias("_revenue"), F.count("_real").alias("_real"), F.grouping_id().alias("_gid")
    ).where((F.col("_real") > 0) | (F.col("_gid") == 3))
    level = F.when(F.col("_gid") == 0, "product").when(F.col("_gid") == 1, "category").otherwise("all")
    return rolled.select(
        level.alias("level"), "category", "product_id", money(F.col("_revenue")).alias("revenue")
    )


def avg_completed_value_by_category(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Completed carts and their exact mean value per category."""
    per = (
        completed(_with_product(carts))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("cart_value").alias("_sum"),
             F.count("cart_value").alias("_valued"))
        .join(products.select("product_id", "category"), "product_id")
    )
    return (
        per.groupBy("category")
        .agg(F.sum("_n").alias("completed_carts"), F.sum("_sum").alias("_sum"), F.sum("_valued").alias("_valued"))
        .select("category", "completed_carts",
                money_ratio(F.col("_sum"), F.col("_valued")).alias("avg_cart_value"))
        .orderBy(F.desc("avg_cart_value"), F.asc("category"))
    )


def category_share_within_device(carts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per (device, category): completed-cart revenue and its share of the
    device's revenue."""
    per_pair = (
        completed(carts)
        .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.sum("cart_value").alias("_revenue"))
        .join(customers.select("customer_id", "device"), "customer_id")
        .join(products.select("product_id", "category"), "product_id")
    )
    groups = per_pair.groupBy("device", "category").agg(F.sum("_revenue").alias("_revenue"))
    device_total = F.sum("_revenue").over(Window.partitionBy("device"))
    return (
        groups.withColumn("_device", device_total)
        .select("device", "category", money(F.col("_revenue")).alias("revenue"),
                money_pct(F.col("_revenue"), F.col("_device")).alias("share_within_device_pct"))
        .orderBy("device", "category")
    )


def category_revenue_share(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue and its share of all matched revenue."""
    per = revenue_per_key(carts, "product_id").join(products.select("product_id", "category"), "product_id")
    groups = per.groupBy("category").agg(F.sum("revenue").alias("_revenue"))
    total = groups.agg(F.sum("_revenue")).scalar()
    return (
        groups.withColumn("_total", total)
        .select("category", money(F.col("_revenue")).alias("revenue"),
                money_pct(F.col("_revenue"), F.col("_total")).alias("share_pct"))
        .orderBy(F.desc("revenue"), F.asc("category"))
    )


def revenue_by_category_month(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Completed-cart revenue per (category, UTC month)."""
    per = (
        completed(_with_product(carts))
        .groupBy("product_id", utc_month(F.col("cart_date")).alias("month"))
        .agg(F.sum("cart_value").alias("_revenue"))
        .join(products.select("product_id", "category"), "product_id")
    )
    return (
        per.groupBy("category", "month").agg(money(F.sum("_revenue")).alias("revenue"))
        .select("category", "month", "revenue")
        .orderBy("month", "category")
    )


def abandonment_by_category(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Abandonment rate per product category and its share of abandoned carts."""
    per = (
        _with_product(carts)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("total_carts"), F.sum("abandoned").alias("abandoned_carts"))
        .join(products.select("product_id", "category"), "product_id")
    )
    rates = rate_from_counts(per, ["category"])
    return share_of_total(rates, "abandoned_carts", "share_of_abandoned_pct").orderBy(
        F.desc("abandonment_pct"), F.asc("category")
    )
