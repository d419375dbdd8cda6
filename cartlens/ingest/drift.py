"""Where the columns of raw worksheet exports drift from the cart table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.labels import blank_to_null
from cartlens.ingest.cells import INTEGER_COLUMNS, parse_amount, parse_cart_date, parse_integer
from cartlens.schema import CART_COLUMNS
from cartlens.sources.sheets import sheet_rows


def schema_drift(files: DataFrame) -> DataFrame:
    """The columns of each export (batch_id, content), before any of it is loaded.

    One row for each header cell, with its position from 1, and one without a
    position for each cart column that the header lacks. inferred_type is the
    first of bigint, decimal(18,2) and timestamp that all filled cells can be
    read as, else string; misfit_cells counts those that the cart column of this
    name would refuse, and is NULL for names that aren't cart columns. Files
    with broken quoting have no rows.
    """
    rows = sheet_rows(files.select("batch_id", "content"), "content").where("broken is null")
    # The header row takes part without a value, so that a file without data is listed too.
    cells = rows.select("batch_id", "row_number", "cells", F.posexplode("header").alias("place", "column_name"))
    text = cells.select("batch_id", (F.col("place") + 1).cast("bigint").alias("position"), "column_name",
                        F.when(F.col("row_number") > 1, blank_to_null(F.get("cells", F.col("place")))).alias("text"))
    value, name = F.col("text"), F.col("column_name")
    tested = text.select(
        "batch_id", "position", "column_name", "text", parse_integer(value).isNotNull().alias("bigint"),
        parse_amount(value).isNotNull().alias("amount"), parse_cart_date(value).isNotNull().alias("timestamp"))
    fits = F.when(name.isin(*INTEGER_COLUMNS), F.col("bigint")).when(name == "cart_value", F.col("amount")).when(
        name == "cart_date", F.col("timestamp")).when(name == "traffic_source", F.lit(True))
    filled = F.count("text")

    def all_filled(test: str):
        return F.count_if(F.col(test)) == filled

    found = tested.groupBy("batch_id", "position", "column_name").agg(
        filled.alias("filled_cells"),
        F.when(F.col("column_name").isin(*CART_COLUMNS), F.count_if(F.col("text").isNotNull() & ~fits)).alias("misfit_cells"),
        F.when(filled == 0, F.lit(None)).when(all_filled("bigint"), F.lit("bigint")).when(all_filled("amount"), F.lit("decimal(18,2)")).when(
            all_filled("timestamp"), F.lit("timestamp")).otherwise(F.lit("string")).alias("inferred_type"))
    absent = F.array_except(F.array(*[F.lit(c) for c in CART_COLUMNS]), F.col("header"))
    missing = rows.where("row_number = 1").select(
        "batch_id", F.lit(None).cast("bigint").alias("position"), F.explode(absent).alias("column_name"),
        F.lit(0).cast("bigint").alias("filled_cells"), F.lit(0).cast("bigint").alias("misfit_cells"), F.lit(None).cast("string").alias("inferred_type"))
    return found.unionByName(missing)
