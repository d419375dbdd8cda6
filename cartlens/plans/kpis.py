"""The seventeen dashboard KPIs over carts, customers and products.

"Completed" means ``abandoned = 0``; a NULL flag is neither completed nor
abandoned. Revenue is the sum of ``cart_value`` over completed carts; a cart's
whole value and all its units go to its one product. Percentages run from 0
to 100 and are rounded half away from zero to two decimals from the exact
fraction (see :mod:`cartlens.functions.numeric`). Labels are grouped exactly
as stored.

Joins to a dimension first aggregate the carts per dimension key, so the join
sees one row per key on each side: a customer holding a large share of all
carts is summed map-side instead of landing in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.bands import SESSION_BANDS, VALUE_BANDS, band
from cartlens.functions.calendar import utc_month
from cartlens.functions.numeric import mean2, money, money_ratio
from cartlens.operators.rates import (
    rate_by,
    rate_from_counts,
    share_of_total,
    share_within,
)
from cartlens.operators.ranking import top_k_per_group



def is_abandoned():
    """The cart was left unpaid."""
    return F.col("abandoned") == 1


def is_completed():
    """The cart was paid."""
    return F.col("abandoned") == 0


def completed(carts: DataFrame) -> DataFrame:
    """Carts that were paid."""
    return carts.where(is_completed())


def counts_per_customer(carts: DataFrame) -> DataFrame:
    """total_carts and abandoned_carts per non-NULL customer_id."""
    return (
        carts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_carts"),
            F.sum("abandoned").alias("abandoned_carts"),
        )
    )


def revenue_per_key(carts: DataFrame, key: str) -> DataFrame:
    """Exact completed-cart revenue per non-NULL value of ``key``."""
    return (
        completed(carts)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("cart_value").alias("revenue"))
    )


def _rate_and_share(df: DataFrame) -> DataFrame:
    return share_of_total(df, "abandoned_carts", "share_of_abandoned_pct")


def abandonment_rate(carts: DataFrame) -> DataFrame:
    """One row: total_carts, abandoned_carts, abandonment_pct."""
    return rate_by(carts, [])


def abandonment_by_session_length(carts: DataFrame) -> DataFrame:
    """Abandoned carts per session-length band and each band's share of all
    abandoned carts. A share, not a rate: completed carts are not read."""
    edges, labels = SESSION_BANDS
    per_band = (
        carts.where(is_abandoned())
        .groupBy(band(F.col("session_minutes"), edges, labels).alias("session_band"))
        .agg(F.count(F.lit(1)).alias("abandoned_carts"))
    )
    return share_of_total(per_band, "abandoned_carts", "share_of_abandoned_pct").orderBy(
        "session_band"
    )


def abandonment_by_device(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Abandonment rate per customer device and its share of abandoned carts."""
    joined = counts_per_customer(carts).join(
        customers.select("customer_id", "device"), "customer_id"
    )
    per_device = rate_from_counts(joined, ["device"])
    return _rate_and_share(per_device).select(
        "device", "total_carts", "abandoned_carts", "abandonment_pct", "share_of_abandoned_pct"
    ).orderBy(F.desc("abandonment_pct"), F.asc("device"))


def gross_revenue(carts: DataFrame) -> DataFrame:
    """One row: the revenue of all completed carts, NULL when there is none."""
    return completed(carts).agg(money(F.sum("cart_value")).alias("revenue"))


def abandonment_by_cart_value(carts: DataFrame) -> DataFrame:
    """Abandonment rate per cart-value band, over all carts."""
    edges, labels = VALUE_BANDS
    per_band = rate_by(carts, [band(F.col("cart_value"), edges, labels).alias("value_band")])
    return _rate_and_share(per_band).orderBy("value_band")


def abandonment_by_traffic_source(carts: DataFrame) -> DataFrame:
    """Abandonment rate per stored traffic_source spelling."""
    per_source = rate_by(carts, ["traffic_source"])
    return _rate_and_share(per_source).orderBy(F.desc("abandonment_pct"), F.asc("traffic_source"))


def customers_by_device_gender(customers: DataFrame) -> DataFrame:
    """Customer rows per (device, gender) and the share within the device."""
    counts = customers.groupBy("device", "gender").agg(F.count(F.lit(1)).alias("customer_count"))
    return share_within(counts, ["device"], "customer_count", "share_within_device_pct").orderBy(
        "device", "gender"
    )


def _revenue_by_product_attribute(carts: DataFrame, products: DataFrame, attr: str) -> DataFrame:
    joined = revenue_per_key(carts, "product_id").join(
        products.select("product_id", attr), "product_id"
    )
    return joined.groupBy(attr).agg(F.sum("revenue").alias("revenue"))


def revenue_by_category(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Completed-cart revenue per product category."""
    per_cat = _revenue_by_product_attribute(carts, products, "category")
    return per_cat.select("category", money(F.col("revenue")).alias("revenue")).orderBy(
        F.desc("revenue"), F.asc("category")
    )


def _top_products(carts: DataFrame, products: DataFrame, measure_col, name: str, k: int,
                  cast: str) -> DataFrame:
    per_product = (
        completed(carts)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(measure_col.alias("_measure"))
        .join(products.select("product_id", "product_name", "category"), "product_id")
    )
    top = top_k_per_group(
        per_product,
        ["category"],
        [F.col("_measure").desc_nulls_last(), F.col("product_id").asc()],
        k,
    )
    value = money(F.col("_measure")) if cast == "money" else F.col("_measure").cast(cast)
    return top.select(
        "category", "product_id", "product_name", value.alias(name), "position"
    ).orderBy("category", "position")


def top_products_by_revenue(carts: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-revenue products of each category."""
    return _top_products(carts, products, F.sum("cart_value"), "revenue", k, "money")


def top_products_by_units(carts: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k products of each category with the most units in completed carts."""
    return _top_products(carts, products, F.sum("items_in_cart"), "units_sold", k, "bigint")


def avg_cart_value(carts: DataFrame) -> DataFrame:
    """One row: exact mean of all non-NULL cart values."""
    return carts.agg(
        money_ratio(F.sum("cart_value"), F.count("cart_value")).alias("avg_cart_value")
    )


def avg_session_minutes(carts: DataFrame) -> DataFrame:
    """One row: exact mean session length of all carts."""
    return carts.agg(
        mean2(F.sum("session_minutes"), F.count("session_minutes")).alias("avg_session_minutes")
    )


def avg_items_per_cart(carts: DataFrame) -> DataFrame:
    """One row: exact mean units per cart."""
    return carts.agg(
        mean2(F.sum("items_in_cart"), F.count("items_in_cart")).alias("avg_items_per_cart")
    )


def city_summary(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per city: registered customers, their completed-cart revenue and the
    revenue per registered customer. Customers with no cart count, with 0."""
    per_customer = (
        carts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(is_completed(), F.col("cart_value")).otherwise(F.lit(0))).alias("revenue"),
            F.lit(True).alias("_has_cart"),
        )
    )
    joined = customers.select("customer_id", "city").join(per_customer, "customer_id", "left")
    contribution = F.when(F.col("_has_cart").isNull(), F.lit(0)).otherwise(F.col("revenue"))
    per_city = joined.groupBy("city").agg(
        F.count("customer_id").alias("customer_count"),
        F.sum(contribution).alias("revenue"),
    )
    return per_city.select(
        "city",
        "customer_count",
        money(F.col("revenue")).alias("revenue"),
        money_ratio(F.col("revenue"), F.col("customer_count")).alias("revenue_per_customer"),
    ).orderBy(F.desc("revenue"), F.asc("city"))


def revenue_by_device(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed-cart revenue per customer device."""
    joined = revenue_per_key(carts, "customer_id").join(
        customers.select("customer_id", "device"), "customer_id"
    )
    return joined.groupBy("device").agg(money(F.sum("revenue")).alias("revenue")).orderBy(
        F.desc("revenue"), F.asc("device")
    )


def revenue_by_month(carts: DataFrame) -> DataFrame:
    """Completed-cart revenue per UTC calendar month of cart_date (yyyy-MM)."""
    return (
        completed(carts)
        .groupBy(utc_month(F.col("cart_date")).alias("month"))
        .agg(money(F.sum("cart_value")).alias("revenue"))
        .orderBy("month")
    )


def traffic_source_summary(carts: DataFrame) -> DataFrame:
    """Per stored traffic_source: distinct customers with any cart, and
    completed-cart revenue (0 for a channel without sales)."""
    agg = carts.groupBy("traffic_source").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum(F.when(is_completed(), F.col("cart_value")).otherwise(F.lit(0))).alias("revenue"),
    )
    return agg.select(
        "traffic_source", "customer_count", money(F.col("revenue")).alias("revenue")
    ).orderBy(F.desc("revenue"), F.asc("traffic_source"))


# Which tables each KPI reads, in argument order.
KPI_INPUTS = {
    "abandonment_rate": (abandonment_rate, ("carts",)),
    "abandonment_by_session_length": (abandonment_by_session_length, ("carts",)),
    "abandonment_by_device": (abandonment_by_device, ("carts", "customers")),
    "gross_revenue": (gross_revenue, ("carts",)),
    "abandonment_by_cart_value": (abandonment_by_cart_value, ("carts",)),
    "abandonment_by_traffic_source": (abandonment_by_traffic_source, ("carts",)),
    "customers_by_device_gender": (customers_by_device_gender, ("customers",)),
    "revenue_by_category": (revenue_by_category, ("carts", "products")),
    "top_products_by_revenue": (top_products_by_revenue, ("carts", "products")),
    "top_products_by_units": (top_products_by_units, ("carts", "products")),
    "avg_cart_value": (avg_cart_value, ("carts",)),
    "avg_session_minutes": (avg_session_minutes, ("carts",)),
    "avg_items_per_cart": (avg_items_per_cart, ("carts",)),
    "city_summary": (city_summary, ("carts", "customers")),
    "revenue_by_device": (revenue_by_device, ("carts", "customers")),
    "revenue_by_month": (revenue_by_month, ("carts",)),
    "traffic_source_summary": (traffic_source_summary, ("carts",)),
}


def compute(name: str, carts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Run KPI ``name`` over the given tables."""
    fn, inputs = KPI_INPUTS[name]
    tables = {"carts": carts, "customers": customers, "products": products}
    return fn(*[tables[i] for i in inputs])
