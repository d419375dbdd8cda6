"""Declared schemas of the cart tables, and alignment of incoming frames to
them by column name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

# The nine cart columns a sheet line carries, in sheet order.
CART_COLUMNS = (
    "cart_id",
    "customer_id",
    "product_id",
    "cart_date",
    "cart_value",
    "items_in_cart",
    "session_minutes",
    "traffic_source",
    "abandoned",
)

CARTS = StructType(
    [
        StructField("cart_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("cart_date", TimestampType()),
        StructField("cart_value", MONEY),
        StructField("items_in_cart", LongType()),
        StructField("session_minutes", LongType()),
        StructField("traffic_source", StringType()),
        StructField("abandoned", LongType()),
        StructField("loaded_at", TimestampType()),
    ]
)

CUSTOMERS = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("age", LongType()),
        StructField("gender", StringType()),
        StructField("city", StringType()),
        StructField("device", StringType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("price", MONEY),
    ]
)

SHEET_EXPORTS = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("row_number", LongType()),
        StructField("exported_at", TimestampType()),
    ]
    + [StructField(c, StringType()) for c in CART_COLUMNS]
)


class SchemaMismatch(ValueError):
    """Raised when a frame's columns do not match the declared schema."""


def check_columns(df: DataFrame, schema: StructType, what: str = "input") -> None:
    """Fail unless df has exactly the schema's column names (any order)."""
    have = [c.lower() for c in df.columns]
    want = [f.name.lower() for f in schema.fields]
    missing = [c for c in want if c not in have]
    extra = [c for c in have if c not in want]
    if missing or extra or len(set(have)) != len(have):
        raise SchemaMismatch(f"{what}: missing columns {missing}, unexpected columns {extra}")


def _exact_cast(src: Column, given: DataType, field: StructField) -> Column:
    """``src`` in the field's type; raises on a value that the cast changes."""
    out = src.cast(field.dataType)
    if not isinstance(field.dataType, NumericType):
        return out
    compared = DecimalType(38, 18) if isinstance(given, StringType) else given
    changed = src.cast(compared) != out.cast(compared)
    problem = F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), src.cast("string"))
    return F.when(changed, F.raise_error(problem)).otherwise(out)


def align(df: DataFrame, schema: StructType, what: str = "input") -> DataFrame:
    """Select the schema's columns by name, in its order, cast to its types.

    A value that does not fit its type, or would lose digits in it, raises at
    execution.
    """
    check_columns(df, schema, what)
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = df[by_lower[field.name.lower()]]
        given = df.schema[by_lower[field.name.lower()]].dataType
        if given != field.dataType:
            src = _exact_cast(src, given, field)
        cols.append(src.alias(field.name))
    return df.select(*cols)
