"""Abandonment by segment: session bands, customer attributes, channels and
cart sizes, a cube with subtotals, a chi-square test of independence and
Wilson score intervals. Customer attributes come from a join of per-customer
counts, so the join sees one row per customer."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cartlens.functions.bands import SESSION_BANDS, VALUE_BANDS, band
from cartlens.operators.rates import rate_by, rate_from_counts, with_rate


def _counts_by(carts: DataFrame, keys: list[str]) -> DataFrame:
    return carts.where(F.col("customer_id").isNotNull()).groupBy("customer_id", *keys).agg(
        F.count(F.lit(1)).alias("total_carts"), F.sum("abandoned").alias("abandoned_carts")
    )


def _customer_rates(carts: DataFrame, customers: DataFrame, attr, keys: list[str] | None = None) -> DataFrame:
    keys = keys or []
    joined = _counts_by(carts, keys).join(customers, "customer_id")
    return rate_from_counts(joined, [attr, *keys])


def abandonment_rate_by_session_band(carts: DataFrame) -> DataFrame:
    """Abandonment rate within each session-length band, over all carts."""
    edges, labels = SESSION_BANDS
    return rate_by(carts, [band(F.col("session_minutes"), edges, labels).alias("session_band")]).orderBy(
        "session_band"
    )


def abandonment_rate_by_session_band_and_device(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Abandonment rate per session-length band within each customer device,
    to see whether the effect of long sessions holds on every device."""
    edges, labels = SESSION_BANDS
    banded = carts.withColumn("session_band", band(F.col("session_minutes"), edges, labels))
    return _customer_rates(banded, customers.select("customer_id", "device"), "device", ["session_band"]).select(
        "device", "session_band", "total_carts", "abandoned_carts", "abandonment_pct"
    ).orderBy("device", "session_band")


def abandonment_by_device_and_source(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Abandonment rate per (customer device, stored traffic_source)."""
    return _customer_rates(carts, customers.select("customer_id", "device"), "device", ["traffic_source"]).select(
        "device", "traffic_source", "total_carts", "abandoned_carts", "abandonment_pct"
    ).orderBy("device", "traffic_source")


def abandonment_by_city(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Abandonment rate per customer city."""
    return _customer_rates(carts, customers.select("customer_id", "city"), "city").orderBy(
        F.desc("abandonment_pct"), F.asc("city")
    )


# Age bands: (label, lowest age, highest age), both ends included.
AGE_BANDS = (("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54),
             ("55-64", 55, 64), ("65+", 65, 120))


def age_band(age) -> F.Column:
    """The age band of an age in years; 'unknown' for NULL or ages outside
    18..120."""
    expr = None
    for label, lo, hi in AGE_BANDS:
        test = age.between(lo, hi)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(F.lit("unknown"))


def abandonment_by_age_band(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Abandonment rate per customer age band."""
    dim = customers.select("customer_id", age_band(F.col("age")).alias("age_band"))
    return _customer_rates(carts, dim, "age_band").orderBy("age_band")


def abandonment_by_items_in_cart(carts: DataFrame) -> DataFrame:
    """Abandonment rate per stored items_in_cart value."""
    return rate_by(carts, ["items_in_cart"]).orderBy(F.asc_nulls_first("items_in_cart"))


def abandonment_cube_device_source(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Abandonment rate by device and channel, by each alone, and overall;
    level tells a subtotal from a stored NULL."""
    joined = _counts_by(carts, ["traffic_source"]).join(customers.select("customer_id", "device"), "customer_id").select(
        "device", "traffic_source", "total_carts", "abandoned_carts", F.lit(1).alias("_real"))
    # One more row without carts, so that an empty table still has its overall row.
    none = carts.sparkSession.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in joined.schema))
    cubed = joined.union(none).cube("device", "traffic_source").agg(
        F.coalesce(F.sum("total_carts"), F.lit(0)).cast("bigint").alias("total_carts"),
        F.count("_real").alias("_real"),
        F.sum("abandoned_carts").cast("bigint").alias("abandoned_carts"),
        F.grouping_id().alias("_gid"),
    ).where((F.col("_real") > 0) | (F.col("_gid") == 3))
    level = (
        F.when(F.col("_gid") == 0, "device_source").when(F.col("_gid") == 1, "device")
        .when(F.col("_gid") == 2, "source").otherwise("all")
    )
    return with_rate(cubed).select(
        level.alias("level"), "device", "traffic_source", "total_carts", "abandoned_carts", "abandonment_pct"
    )


def _make_upper_tail():
    """Build the chi-square upper-tail function inside a closure, so that
    Spark ships it to Python workers by value."""

    def chi_square_upper_tail(x: float, dof: int) -> float | None:
        """P(X >= x) for a chi-square variable with ``dof`` degrees of
        freedom: the regularized upper incomplete gamma Q(dof/2, x/2), by its
        series below a + 1 and its continued fraction above."""
        if x is None or dof is None or dof <= 0:
            return None
        a, z = dof / 2.0, x / 2.0
        if z <= 0:
            return 1.0
        log_front = a * math.log(z) - z - math.lgamma(a)
        if z < a + 1:
            term = total = 1.0 / a
            k = a
            for _ in range(100_000):
                k += 1
                term *= z / k
                total += term
                if abs(term) < abs(total) * 1e-16:
                    break
            return max(0.0, 1.0 - math.exp(log_front) * total)
        tiny = 1e-300
        b = z + 1 - a
        c = 1 / tiny
        d = 1 / b
        h = d
        for i in range(1, 100_000):
            an = -i * (i - a)
            b += 2
            d = an * d + b
            d = tiny if abs(d) < tiny else d
            c = b + an / c
            c = tiny if abs(c) < tiny else c
            d = 1 / d
            delta = d * c
            h *= delta
            if abs(delta - 1) < 1e-16:
                break
        return math.exp(log_front) * h

    return chi_square_upper_tail


chi_square_upper_tail = _make_upper_tail()


def _upper_tail_udf():
    tail = _make_upper_tail()

    @pandas_udf("double")
    def upper_tail(x: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series(
            [tail(float(a), int(b)) if pd.notna(a) and pd.notna(b) else None for a, b in zip(x, dof)],
            dtype="float64",
        )

    return upper_tail


def _cells(df: DataFrame, name: str, segment) -> DataFrame:
    return df.groupBy(segment.alias("segment"), F.col("abandoned").alias("outcome")).agg(
        F.count(F.lit(1)).alias("observed")
    ).withColumn("segmentation", F.lit(name))


def abandonment_segment_chi_square(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Pearson chi-square test of independence between each segmentation
    (session band, value band, traffic_source, device) and the outcome.

    Uses chi2 = n * sum(o^2 / (row * col)) - n over the observed cells of the
    segment-by-outcome table, which equals the usual sum over all cells, so
    only cells with rows are needed."""
    flagged = carts.where(F.col("abandoned").isin(0, 1))
    s_edges, s_labels = SESSION_BANDS
    v_edges, v_labels = VALUE_BANDS
    per_customer = flagged.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "abandoned").agg(
        F.count(F.lit(1)).alias("_n")
    )
    device_cells = (
        per_customer.join(customers.select("customer_id", "device"), "customer_id")
        .groupBy(F.col("device").alias("segment"), F.col("abandoned").alias("outcome"))
        .agg(F.sum("_n").cast("bigint").alias("observed"))
        .withColumn("segmentation", F.lit("device"))
    )
    cells = (
        _cells(flagged, "session_band", band(F.col("session_minutes"), s_edges, s_labels))
        .unionByName(_cells(flagged, "value_band", band(F.col("cart_value"), v_edges, v_labels)))
        .unionByName(_cells(flagged, "traffic_source", F.col("traffic_source")))
        .unionByName(device_cells)
    )
    by_seg = Window.partitionBy("segmentation", "segment")
    by_out = Window.partitionBy("segmentation", "outcome")
    with_totals = cells.withColumn("_row", F.sum("observed").over(by_seg)).withColumn(
        "_col", F.sum("observed").over(by_out)
    )
    # Doubles: the product of two totals of large tables does not fit a bigint.
    n = F.sum("observed").over(Window.partitionBy("segmentation")).cast("double")
    expected = with_totals.withColumn("_expected", F.col("_row").cast("double") * F.col("_col").cast("double") / n)
    stats = expected.groupBy("segmentation").agg(
        F.sum("observed").cast("bigint").alias("n"),
        F.sum(F.pow(F.col("observed") - F.col("_expected"), F.lit(2)) / F.col("_expected")).alias("_present"),
        F.sum("_expected").alias("_covered"),
        F.count("*").alias("_cells"),
        F.count_distinct(F.struct("segment")).alias("_segments"),
        F.count_distinct("outcome").alias("_outcomes"),
    )
    dof = ((F.col("_segments") - 1) * (F.col("_outcomes") - 1)).cast("bigint")
    # A combination without carts has no row; it adds what was expected of it.
    absent = F.when(F.col("_cells") < F.col("_segments") * F.col("_outcomes"), F.col("n") - F.col("_covered")).otherwise(0.0)
    return stats.select(
        "segmentation", "n", (F.col("_present") + absent).alias("chi_square"), dof.alias("degrees_of_freedom"),
    ).withColumn(
        "p_value",
        F.when(F.col("degrees_of_freedom") > 0, _upper_tail_udf()(F.col("chi_square"), F.col("degrees_of_freedom"))),
    )


# Two-sided 95% normal quantile.
Z95 = 1.959963984540054


def abandonment_rate_intervals(carts: DataFrame, z: float = Z95) -> DataFrame:
    """Abandonment rate per stored traffic_source with its Wilson score
    interval, over carts flagged 0 or 1."""
    per = carts.where(F.col("abandoned").isin(0, 1)).groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("abandoned") == 1).alias("k")
    )
    n = F.col("n").cast("double")
    p = F.col("k") / n
    z2 = F.lit(z * z)
    centre = p + z2 / (2 * n)
    spread = F.lit(z) * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    denom = 1 + z2 / n
    return per.select(
        "traffic_source", "n", "k", (p * 100).alias("rate_pct"),
        ((centre - spread) / denom * 100).alias("low_pct"),
        ((centre + spread) / denom * 100).alias("high_pct"),
    ).orderBy(F.desc("rate_pct"), F.asc("traffic_source"))
