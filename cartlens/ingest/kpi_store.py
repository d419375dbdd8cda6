"""Stored KPIs that follow a merged cart table from its changed rows only.

What the KPIs need of the carts is kept as partial sums: per channel and
customer, per product, and per band and month. A refresh reads only the carts
that came or went since the last one, and adds or subtracts them; the seventeen
KPIs are published from the sums. Because rows are counted as well as summed, a
withdrawn cart leaves no trace, not even in a count of distinct customers.

Each refresh writes the sums of its changed carts beside those before it, and last
one entry that names all that now count. So its work grows with the change and not
with the table; the sums are added up when the KPIs are published. A refresh that
stopped before its entry has no effect, and repeating it counts no row twice.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartlens.functions.bands import SESSION_BANDS, VALUE_BANDS, band
from cartlens.functions.calendar import utc_month
from cartlens.functions.numeric import mean2, money, money_ratio
from cartlens.ingest.merge import MergeTable
from cartlens.operators.ranking import top_k_per_group
from cartlens.operators.rates import share_of_total, with_rate
from cartlens.plans.kpis import customers_by_device_gender, is_abandoned, is_completed

_MEASURES = ("cart_value", "session_minutes", "items_in_cart")


def _signed(value: Column) -> Column:
    return F.coalesce(F.sum(value * F.col("sign")), F.lit(0))


#: What the sums are kept by. A cart counts once in each of the three.
GRAINS = {"customer": ("traffic_source", "customer_id"), "product": ("product_id",), "band": ("session_band", "value_band", "month")}
KEYS = [key for keys in GRAINS.values() for key in keys]


def partial_sums(changes: DataFrame) -> DataFrame:
    """Counts and sums of ``changes`` by grain, from one pass over them, with the
    number of values behind each sum, since a sum over none is NULL. A row with
    sign -1 takes its values back."""
    banded = changes.withColumns({
        "session_band": band(F.col("session_minutes"), *SESSION_BANDS), "value_band": band(F.col("cart_value"), *VALUE_BANDS),
        "month": utc_month(F.col("cart_date"))})
    one, paid = F.lit(1), is_completed()
    amounts = {f"{c}_sum": F.col(c) for c in _MEASURES} | {"revenue": F.when(paid, F.col("cart_value")), "units": F.when(paid, F.col("items_in_cart"))}
    counts = {f"{c}_n": F.when(F.col(c).isNotNull(), one) for c in _MEASURES} | {
        "carts": one, "flags": F.col("abandoned"), "flagged": F.when(F.col("abandoned").isNotNull(), one), "left": F.when(is_abandoned(), one),
        "paid": F.when(paid, one), "revenue_n": F.when(paid & F.col("cart_value").isNotNull(), one),
        "units_n": F.when(paid & F.col("items_in_cart").isNotNull(), one)}
    summed = [_signed(v).cast("decimal(38,2)").alias(n) for n, v in amounts.items()] + [_signed(v).cast("bigint").alias(n) for n, v in counts.items()]
    absent = {sum(1 << i for i, key in enumerate(reversed(KEYS)) if key not in keys): grain for grain, keys in GRAINS.items()}
    named = F.element_at(F.create_map(*[F.lit(x) for pair in absent.items() for x in pair]), F.col("_absent").cast("int"))
    sums = banded.groupingSets([[F.col(k) for k in keys] for keys in GRAINS.values()], *KEYS).agg(F.grouping_id().alias("_absent"), *summed)
    return sums.select(named.alias("grain"), *KEYS, *[n for n in (*amounts, *counts)])


def _added_up(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of the same key as one; a key that no cart has any more is gone."""
    own = [F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in sums.columns if c not in keys]
    return sums.groupBy(*keys).agg(*own).where("carts > 0")


def _or_null(total: str, n: str) -> Column:
    return F.when(F.col(n) > 0, F.col(total))


def _rates(sums: DataFrame, *keys: str) -> DataFrame:
    grouped = _added_up(sums.select(*keys, "carts", "flags", "flagged"), list(keys)) if keys else sums.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("carts", "flags", "flagged")])
    return with_rate(grouped.select(*keys, F.col("carts").alias("total_carts"), _or_null("flags", "flagged").alias("abandoned_carts")))


def kpis_from_sums(sums: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The seventeen KPIs from the partial sums of the carts."""
    per_customer, per_product, per_band = (sums.where(F.col("grain") == grain).drop("grain", *set(KEYS) - set(GRAINS[grain])) for grain in GRAINS)
    share = "share_of_abandoned_pct"
    known = per_customer.where("customer_id is not null")
    of_customer = _added_up(known.drop("traffic_source"), ["customer_id"])
    by_device = of_customer.join(customers.select("customer_id", "device"), "customer_id")
    paid_products = per_product.where("paid > 0 and product_id is not null").join(products.select("product_id", "product_name", "category"), "product_id")
    totals = per_band.agg(*[F.sum(c).alias(c) for c in (f"{m}_{part}" for m in _MEASURES for part in ("sum", "n"))])
    left = per_band.groupBy("session_band").agg(F.sum("left").alias("abandoned_carts")).where("abandoned_carts > 0")

    # Carts that weren't paid add 0 to a customer's revenue, paid ones without a value nothing.
    earned = F.when(F.col("carts") - F.col("paid") + F.col("revenue_n") > 0, F.col("revenue"))
    cities = customers.select("customer_id", "city").join(of_customer.select("customer_id", earned.alias("earned"), F.lit(True).alias("seen")), "customer_id", "left")
    cities = cities.groupBy("city").agg(F.count("customer_id").alias("customer_count"), F.sum(F.when(F.col("seen"), F.col("earned")).otherwise(0)).alias("earned"))
    sources = per_customer.groupBy("traffic_source").agg(
        F.count("customer_id").alias("customer_count"), *[F.sum(c).alias(c) for c in ("carts", "paid", "revenue_n", "revenue")])

    def revenue(sums: DataFrame, *keys: str) -> DataFrame:
        paid = sums.where("paid > 0").groupBy(*keys).agg(F.sum("revenue").alias("revenue"), F.sum("revenue_n").alias("revenue_n"))
        return paid.select(*keys, money(_or_null("revenue", "revenue_n")).alias("revenue"))

    def top(total: str, n: str, out: Column) -> DataFrame:
        ranked = paid_products.select("category", "product_id", "product_name", _or_null(total, n).alias("total"))
        best = top_k_per_group(ranked, ["category"], [F.col("total").desc_nulls_last(), F.asc("product_id")], 3)
        return best.select("category", "product_id", "product_name", out, "position")

    return {
        "abandonment_rate": _rates(per_band),
        "abandonment_by_session_length": share_of_total(left, "abandoned_carts", share),
        "abandonment_by_device": share_of_total(_rates(by_device, "device"), "abandoned_carts", share),
        "gross_revenue": revenue(per_band),
        "abandonment_by_cart_value": share_of_total(_rates(per_band, "value_band"), "abandoned_carts", share),
        "abandonment_by_traffic_source": share_of_total(_rates(per_customer, "traffic_source"), "abandoned_carts", share),
        "customers_by_device_gender": customers_by_device_gender(customers),
        "revenue_by_category": revenue(paid_products, "category"),
        "top_products_by_revenue": top("revenue", "revenue_n", money(F.col("total")).alias("revenue")),
        "top_products_by_units": top("units", "units_n", F.col("total").cast("bigint").alias("units_sold")),
        "avg_cart_value": totals.select(money_ratio(F.col("cart_value_sum"), F.col("cart_value_n")).alias("avg_cart_value")),
        "avg_session_minutes": totals.select(mean2(F.col("session_minutes_sum"), F.col("session_minutes_n")).alias("avg_session_minutes")),
        "avg_items_per_cart": totals.select(mean2(F.col("items_in_cart_sum"), F.col("items_in_cart_n")).alias("avg_items_per_cart")),
        "city_summary": cities.select("city", "customer_count", money(F.col("earned")).alias("revenue"),
                                      money_ratio(F.col("earned"), F.col("customer_count")).alias("revenue_per_customer")),
        "revenue_by_device": revenue(by_device, "device"),
        "revenue_by_month": revenue(per_band, "month"),
        "traffic_source_summary": sources.select("traffic_source", "customer_count", money(earned).alias("revenue")),
    }


def long_rows(kpis: dict[str, DataFrame]) -> DataFrame:
    """KPIs of different columns as one table: view_name, labels (a row's text
    columns and product_id, as text), measure and value."""
    out = None
    for name, df in kpis.items():
        labels = [f.name for f in df.schema if isinstance(f.dataType, StringType) or f.name == "product_id"]
        cells = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in df.columns if c not in labels]
        rows = df.select(F.lit(name).alias("view_name"), F.array(*[F.col(c).cast("string") for c in labels]).cast("array<string>").alias("labels"), F.inline(F.array(*cells)))
        out = rows if out is None else out.unionByName(rows)
    return out


@dataclass
class KpiStore:
    """The KPIs of one merged cart table, kept under ``root``."""

    spark: SparkSession
    root: str

    def _last(self) -> dict:
        """The entry of the last refresh that finished."""
        try:
            last = self.spark.read.parquet(os.path.join(self.root, "refreshes")).orderBy(F.desc("number")).first()
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            last = None
        return last.asDict() if last else {"number": 0, "sums": [], "version": None, "attempts": [], "withdrawn": []}

    def _path(self, name: str, refresh: str) -> str:
        return os.path.join(self.root, name, refresh)

    def refresh(self, table: MergeTable) -> None:
        """Bring the sums up to the table as it stands.

        The first refresh reads all carts, and so does one after the table was
        compacted. Any other reads the carts that merges since then added, and
        those of exports withdrawn since then.
        """
        last = self._last()
        entries = table.ledger().select("attempt_id", "batch_id", "withdrawn", "version").collect()
        attempts = {e.attempt_id for e in entries}
        withdrawn = {e.batch_id for e in entries if e.withdrawn}
        version = max((e.version for e in entries), default=0)
        if last["attempts"] and last["version"] != version:
            last = last | {"sums": [], "attempts": [], "withdrawn": []}
        seen, gone = set(last["attempts"]), withdrawn - set(last["withdrawn"])

        rows = table.spark.table(f"{table.name}_rows")
        added = rows.where(F.col("attempt_id").isin(*attempts - seen) & ~F.col("batch_id").isin(*withdrawn))
        removed = rows.where(F.col("attempt_id").isin(*seen) & F.col("batch_id").isin(*gone))
        columns = ["customer_id", "product_id", "cart_date", *_MEASURES, "traffic_source", "abandoned"]
        changes = added.select(*columns, F.lit(1).alias("sign")).unionByName(removed.select(*columns, F.lit(-1).alias("sign")))
        if not last["sums"]:
            changes = changes.unionByName(table.carts.select(*columns, F.lit(1).alias("sign")))
        refresh = uuid.uuid4().hex
        partial_sums(changes).write.mode("error").parquet(self._path("sums", refresh))
        entry = [(last["number"] + 1, [*last["sums"], refresh], version, sorted(attempts), sorted(withdrawn))]
        self.spark.createDataFrame(entry, "number long, sums array<string>, version long, attempts array<string>, withdrawn array<long>").coalesce(
            1).write.mode("append").parquet(os.path.join(self.root, "refreshes"))

    def publish(self, customers: DataFrame, products: DataFrame) -> DataFrame:
        """Compute the KPIs from the sums of the last refresh and store them; as
        stored, in the columns of :func:`long_rows`."""
        stored = uuid.uuid4().hex
        changed = self.spark.read.parquet(*[self._path("sums", refresh) for refresh in self._last()["sums"]])
        _added_up(changed, ["grain", *KEYS]).write.mode("error").parquet(self._path("totals", stored))
        totals = self.spark.read.parquet(self._path("totals", stored))
        path = self._path("kpis", stored)
        long_rows(kpis_from_sums(totals, customers, products)).coalesce(1).write.mode("error").parquet(path)
        return self.spark.read.parquet(path)
