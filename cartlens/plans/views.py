"""The KPIs as named views over catalog tables, for one session or for all
that share the catalog, and the dashboard refresh that computes all of them over
one read of the tables."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cartlens.plans import kpis

KPI_NAMES = tuple(kpis.KPI_INPUTS)


def register_views(spark: SparkSession, carts: DataFrame, customers: DataFrame,
                   products: DataFrame) -> list[str]:
    """Create or replace one temporary view per KPI over the given tables.

    Pass frames read from catalog tables (``spark.table(name)``) so that rows
    appended to those tables later show in the views.
    """
    for name in KPI_NAMES:
        kpis.compute(name, carts, customers, products).createOrReplaceTempView(name)
    return list(KPI_NAMES)


def publish_views(spark: SparkSession, database: str, carts: str, customers: str, products: str) -> None:
    """Publish the KPIs as views in ``database``, so that any session with this
    catalog can read them by name.

    ``carts``, ``customers`` and ``products`` name catalog tables or views. The
    views hold SQL text, not rows: they resolve these names when they are read.
    Publishing again replaces them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, source in (("cart_events", carts), ("customers", customers), ("products", products)):
        columns = ", ".join(f"`{c}`" for c in spark.table(source).columns)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} FROM {source}")
    text = resources.files("cartlens.plans").joinpath("kpi_views.sql").read_text().replace("{db}", database)
    for statement in text.split(";\n"):
        if statement.strip():
            spark.sql(statement)


def published_totals(spark: SparkSession, database: str) -> DataFrame:
    """view_name, row_count and measure_total of each view in ``database``, read
    now. The measure is a view's first numeric column that isn't a key."""
    parts = []
    for name in KPI_NAMES:
        view = spark.table(f"{database}.{name}")
        measure = next(f.name for f in view.schema if isinstance(f.dataType, NumericType) and f.name != "product_id")
        parts.append(view.agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count"),
                              F.sum(measure).cast("double").alias("measure_total")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """view_name and row_count of each view, read now."""
    parts = [spark.table(n).agg(F.lit(n).alias("view_name"), F.count(F.lit(1)).alias("row_count"))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_frame(carts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """All seventeen KPIs as one frame: ``kpi_name`` and one struct column per
    KPI holding that KPI's row (NULL on the rows of the other KPIs), so every
    KPI keeps its own columns and types while the whole refresh is one plan.
    """
    parts = {name: kpis.compute(name, carts, customers, products) for name in KPI_NAMES}
    types = {name: df.select(F.struct(*df.columns).alias("r")).schema["r"].dataType
             for name, df in parts.items()}
    frames = []
    for name, df in parts.items():
        frames.append(df.select(
            F.lit(name).alias("kpi_name"),
            *[
                (F.struct(*df.columns) if other == name else F.lit(None).cast(types[other])).alias(other)
                for other in KPI_NAMES
            ],
        ))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def publish_report(spark: SparkSession, carts: DataFrame, customers: DataFrame,
                   products: DataFrame, out_dir: str) -> DataFrame:
    """Compute all seventeen KPIs in one job and write them to ``out_dir`` as
    one Parquet dataset partitioned by kpi_name (read one back with
    ``read_report``). Returns view_name, row_count of what was written.

    The cart columns the KPIs use are cached, so the seventeen aggregations
    of the job share one scan of the fact table; tasks that need a cached
    partition another task is computing wait for it instead of reading the
    table again. KPI rows number at most the dimension values they group
    by, so gathering each KPI into one file before the write moves little.
    """
    shared = carts.select(
        "cart_id", "customer_id", "product_id", "cart_date", "cart_value",
        "items_in_cart", "session_minutes", "traffic_source", "abandoned",
    ).persist()
    try:
        report_frame(shared, customers, products).repartition("kpi_name").write.mode(
            "overwrite"
        ).partitionBy("kpi_name").parquet(out_dir)
    finally:
        shared.unpersist()
    written = spark.read.parquet(out_dir).groupBy("kpi_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(n,) for n in KPI_NAMES], "kpi_name string")
    return names.join(written, "kpi_name", "left").select(
        F.col("kpi_name").alias("view_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One KPI of a published report, with the KPI's own columns."""
    if name not in KPI_NAMES:
        raise ValueError(f"not a KPI: {name!r}")
    return spark.read.parquet(out_dir).where(F.col("kpi_name") == name).select(f"{name}.*")
