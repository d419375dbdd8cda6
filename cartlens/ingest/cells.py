"""Typing of exported sheet cells.

A sheet export holds every cell as text. Numeric and date cells are trimmed;
a cell that is empty after trimming is NULL. Integers are an optional minus
and decimal digits within 64 bits; cart_value has at most two decimals and
fits decimal(18,2); cart_date is ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd`` or
``dd/MM/yyyy`` (the last two at midnight), read as UTC, and must be a real
calendar date. traffic_source is kept as typed, empty becoming NULL.

A line is typed when all its cells pass; every failing non-empty cell is
reported with its export, line number, column name and raw text. Both come
from the same projections of the lines, so typing stays a single map-side
pass inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.labels import strip_ws
from cartlens.schema import CART_COLUMNS, MONEY

INTEGER_COLUMNS = ("cart_id", "customer_id", "product_id", "items_in_cart", "session_minutes", "abandoned")
TYPED_COLUMNS = INTEGER_COLUMNS[:3] + ("cart_date", "cart_value") + INTEGER_COLUMNS[3:]
LINE_KEYS = ("batch_id", "row_number", "exported_at")

_INTEGER = r"^-?[0-9]+$"
_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_DATE_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_DATE_DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"


def _cleaned(raw: Column) -> Column:
    t = strip_ws(raw)
    return F.when(t != "", t)


def parse_integer(text: Column) -> Column:
    """A trimmed cell as bigint; NULL when it is not a 64-bit integer."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """A trimmed cell as decimal(18,2); NULL unless it has at most two
    decimals and fits."""
    return F.when(text.rlike(_AMOUNT), text.try_cast(MONEY))


def parse_cart_date(text: Column) -> Column:
    """A trimmed cell as a UTC timestamp; NULL for other layouts and for
    dates that do not exist. The three layouts are rewritten to one text
    form and parsed once, with an explicit UTC offset."""
    canonical = (
        F.when(text.rlike(_DATETIME), text)
        .when(text.rlike(_DATE_ISO), F.concat(text, F.lit(" 00:00:00")))
        .when(
            text.rlike(_DATE_DAY_FIRST),
            F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"),
                     F.substring(text, 1, 2), F.lit(" 00:00:00")),
        )
    )
    return F.try_to_timestamp(F.concat(canonical, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def _parse(name: str, text: Column) -> Column:
    if name == "cart_value":
        return parse_amount(text)
    if name == "cart_date":
        return parse_cart_date(text)
    return parse_integer(text)


def with_typing(lines: DataFrame) -> DataFrame:
    """Lines with their typed cart columns, the raw cells (``_raw_<col>``)
    and one failure flag per typed column (``_bad_<col>``: a non-empty cell
    that fails).

    Cells are trimmed in one projection and parsed in the next, so each
    trim runs once per cell; Spark keeps the two projections apart because
    the trimmed text is used several times.
    """
    keys = [F.col(k) for k in LINE_KEYS]
    trimmed = lines.select(
        *keys,
        *[F.col(c).alias(f"_raw_{c}") for c in CART_COLUMNS],
        *[_cleaned(F.col(c)).alias(f"_t_{c}") for c in CART_COLUMNS if c != "traffic_source"],
    )
    typed_cols = []
    flags = []
    for name in CART_COLUMNS:
        if name == "traffic_source":
            raw = F.col(f"_raw_{name}")
            typed_cols.append(F.when(raw != "", raw).alias(name))
            continue
        text = F.col(f"_t_{name}")
        value = _parse(name, text)
        typed_cols.append(value.alias(name))
        flags.append((text.isNotNull() & value.isNull()).alias(f"_bad_{name}"))
    return trimmed.select(*keys, *[F.col(f"_raw_{c}") for c in CART_COLUMNS], *typed_cols, *flags)


def _any_bad() -> Column:
    out = None
    for name in CART_COLUMNS:
        if name == "traffic_source":
            continue
        flag = F.col(f"_bad_{name}")
        out = flag if out is None else out | flag
    return out


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines whose cells all pass, with batch_id, row_number, exported_at and
    the nine typed cart columns."""
    return with_typing(lines).where(~_any_bad()).select(*LINE_KEYS, *CART_COLUMNS)


def rejected_cells(lines: DataFrame) -> DataFrame:
    """One row per failing cell: batch_id, row_number, column_name, raw_value.

    Each line's failing cells are gathered into one array in the same
    projection that types them and then exploded; a line without failures
    has an empty array and yields no rows, so no filter re-evaluates the
    parsing below the projection.
    """
    cells = [
        F.struct(
            F.col(f"_bad_{c}").alias("bad"),
            F.lit(c).alias("column_name"),
            F.col(f"_raw_{c}").alias("raw_value"),
        )
        for c in CART_COLUMNS
        if c != "traffic_source"
    ]
    failing = F.filter(F.array(*cells), lambda cell: cell["bad"])
    return (
        with_typing(lines)
        .select("batch_id", "row_number", F.explode(failing).alias("f"))
        .select("batch_id", "row_number", "f.column_name", "f.raw_value")
    )


def key_guard(lines: DataFrame) -> DataFrame:
    """Typed lines a strict merge would hold back: 'null_key' when cart_id is
    NULL, 'repeated_key' when another typed line of the same export has the
    same cart_id (every such line)."""
    typed = typed_lines(lines).select("batch_id", "row_number", "cart_id")
    repeated = (
        typed.where(F.col("cart_id").isNotNull())
        .groupBy("batch_id", "cart_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .drop("_copies")
    )
    nulls = typed.where(F.col("cart_id").isNull()).withColumn("reason", F.lit("null_key"))
    repeats = typed.join(repeated, ["batch_id", "cart_id"], "left_semi").withColumn(
        "reason", F.lit("repeated_key")
    )
    return nulls.unionByName(repeats).select("batch_id", "row_number", "cart_id", "reason")


def staging_snapshot(lines: DataFrame) -> DataFrame:
    """The staging table after all exports: the typed lines of the highest
    batch_id that has any line."""
    last = lines.agg(F.max("batch_id")).scalar()
    return typed_lines(lines.where(F.col("batch_id") == last)).select(
        "batch_id", "row_number", *CART_COLUMNS
    )
