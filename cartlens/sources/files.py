"""File readers: typed CSV tables, and the schema-inferring reader the staging
step of a plain sheet load uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headered CSV file (or folder of them) as a typed table.

    The header must name exactly the schema's columns; columns are bound by
    name, and a value that does not parse fails the read.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV with inferred column types; 32-bit integers are
    widened to 64 bits so that keys keep one type from batch to batch."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    return df.select(
        *[
            F.col(f.name).cast(LongType()) if isinstance(f.dataType, IntegerType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
