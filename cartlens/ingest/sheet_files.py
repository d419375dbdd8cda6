"""Loading whole CSV files of the cart worksheet, end to end.

Each file is one export. A file is refused whole if its quoting is broken or
if its header isn't the nine cart columns, each once, in any order. The rows of
the others are typed like those of any export and inserted where the cart table
lacks their key; each loaded cart keeps the export and the sheet row it came from.

The exports of a backlog are merged in one pass: a new key belongs to the
earliest export that has a typed row for it, so no export waits for another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.ingest.cells import rejected_cells, typed_lines
from cartlens.ingest.merge import first_export_wins
from cartlens.schema import CART_COLUMNS, CARTS
from cartlens.sources.sheets import cell_of, sheet_rows


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """batch_id, exported_at and content of every CSV file under
    ``{folder}/batch_id=<id>/exported_at=<time>/``."""
    return (
        spark.read.schema("content string, batch_id bigint, exported_at timestamp")
        .text(folder, wholetext=True)
        .select("batch_id", "exported_at", "content")
    )


def cart_rows(files: DataFrame) -> DataFrame:
    """The data rows of each file as cells in the order of CART_COLUMNS:
    batch_id, exported_at, row_number, cells and refused.

    A row with more or fewer cells than the header has NULL cells. A refused
    file gives one row, with the reason in ``refused``; an accepted one without
    data rows gives none.
    """
    fits = F.sort_array("header") == F.sort_array(F.array(*[F.lit(c) for c in CART_COLUMNS]))
    refused = F.when(F.col("broken").isNotNull(), F.concat(F.lit("broken quoting: "), "broken")).when(
        ~fits, F.concat(F.lit("header: "), F.array_join("header", ",")))
    whole = F.size("cells") == F.size("header")
    rows = sheet_rows(files.select("batch_id", "exported_at", "content"), "content").withColumn("refused", refused)
    data = F.col("row_number") > 1
    return rows.where(F.when(F.col("refused").isNull(), data).otherwise(F.coalesce(~data, F.lit(True)))).select(
        "batch_id", "exported_at", F.when(data, F.col("row_number")).alias("row_number"),
        F.when(data & whole, F.array(*[cell_of(c) for c in CART_COLUMNS])).alias("cells"), "refused")


def load_sheet_files(files: DataFrame, carts: DataFrame, out_dir: str) -> DataFrame:
    """``carts`` with the new carts of ``files``, each with its export's time as
    loaded_at, its batch_id and its row_number (NULL for the rows of ``carts``).

    Written under ``out_dir``, for :func:`load_report` and the data's owners:
    ``rows`` (the files' rows), ``staging`` (typed rows), ``quarantine`` (cells
    that fail typing, and rows with a wrong number of cells, which have a NULL
    column_name) and ``inserted``.
    """
    spark = files.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode("error").parquet(path)
        return spark.read.parquet(path)

    rows = written(cart_rows(files), "rows").where(F.col("refused").isNull())
    lines = rows.where(F.col("cells").isNotNull()).select(
        "batch_id", "row_number", "exported_at", *[F.col("cells")[i].alias(c) for i, c in enumerate(CART_COLUMNS)])
    ragged = rows.where(F.col("cells").isNull()).select(
        "batch_id", "row_number", F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("raw_value"))
    written(rejected_cells(lines).unionByName(ragged), "quarantine")
    staged = written(typed_lines(lines), "staging")
    inserted = written(first_export_wins(staged, carts), "inserted")
    columns = [f.name for f in CARTS.fields]
    return carts.select(*columns).withColumns(
        {"batch_id": F.lit(None).cast("bigint"), "row_number": F.lit(None).cast("bigint")}
    ).unionByName(inserted.withColumnRenamed("exported_at", "loaded_at"))


def load_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per file with rows: why it was refused, or its rows read, staged and
    inserted."""

    def counted(name: str, out: str) -> DataFrame:
        return spark.read.parquet(os.path.join(out_dir, name)).groupBy("batch_id").agg(F.count(F.lit(1)).alias(out))

    read = spark.read.parquet(os.path.join(out_dir, "rows")).groupBy("batch_id").agg(
        F.max("refused").alias("refused"), F.count("row_number").alias("rows_read"))
    return read.join(counted("staging", "rows_staged"), "batch_id", "left").join(
        counted("inserted", "rows_inserted"), "batch_id", "left").fillna(0, ["rows_staged", "rows_inserted"])
