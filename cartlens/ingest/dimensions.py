"""Loading the customer and product dimensions into the catalog.

Each table is checked against its declared schema by column name, written to
a new folder, and only then pointed to by the catalog, so a failed load leaves
the previous copy in place. Values are copied as stored.

The files are the one partition of a table ``<name>_rows``, and ``<name>`` is a
view of its columns. The catalog is asked for a partition's folder whenever a
query is planned, so views registered before a load show the new rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.schema import CUSTOMERS, PRODUCTS, align


def load_dimension(spark: SparkSession, df: DataFrame, schema: StructType, table: str,
                   root: str) -> DataFrame:
    """Replace the rows of ``table`` in the catalog with ``df`` aligned to ``schema``.

    Raises on a missing or extra column, or on a value that does not fit
    its declared type; the catalog is changed only after the write succeeded.
    Returns one row: table_name, rows_loaded, distinct_keys, null_keys.
    """
    aligned = align(df, schema, table)
    location = os.path.join(root, table, uuid.uuid4().hex)
    aligned.write.mode("error").parquet(location)
    quoted = location.replace("'", "\\'")
    rows = f"{table}_rows"
    if spark.catalog.tableExists(rows):
        spark.sql(f"ALTER TABLE {rows} PARTITION (copy = 'current') SET LOCATION '{quoted}'")
    else:
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        folder = os.path.dirname(quoted)
        spark.sql(f"CREATE TABLE {rows} ({ddl}, copy string) USING parquet PARTITIONED BY (copy) LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {rows} ADD PARTITION (copy = 'current') LOCATION '{quoted}'")
        spark.sql(f"CREATE VIEW {table} AS SELECT {', '.join(schema.fieldNames())} FROM {rows}")
    key = schema.fields[0].name
    return spark.table(table).agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    )


def load_dimensions(spark: SparkSession, customers: DataFrame, products: DataFrame,
                    root: str) -> DataFrame:
    """Load both dimensions; one summary row per table."""
    c = load_dimension(spark, customers, CUSTOMERS, "customers", root)
    p = load_dimension(spark, products, PRODUCTS, "products", root)
    return c.unionByName(p)
