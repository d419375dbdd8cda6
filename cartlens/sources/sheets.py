"""Cart worksheets exported as CSV files.

Commas part cells, and a line feed, alone or after a carriage return, ends a
row. A cell in quotes may hold commas, line breaks and quotes (written twice);
any other cell is kept as it stands. Files are split into rows of cells first,
and each row keeps its file's header, so that cells are bound to columns by name
whatever the order of a file's columns.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.schema import CART_COLUMNS

ROWS_A_BATCH = 10_000

# A quoted or a plain cell, and what ends it.
_CELL = re.compile(r'(?:"((?:[^"]++|"")*+)"|((?!")(?:[^,\r\n]++|\r(?!\n))*+))(,|\r?\n|\Z)')


class BrokenQuoting(ValueError):
    """A quoted cell is not closed, or goes on after its closing quote."""


def parse_csv(text: str) -> Iterator[list[str]]:
    """The rows of a CSV text. A blank line is a row without cells."""
    at, row, number = 0, [], 1
    while at < len(text) or row:
        cell = _CELL.match(text, at)
        if not cell:
            raise BrokenQuoting(f"row {number}, cell {len(row) + 1}")
        quoted, plain, end = cell.groups()
        row.append(plain if quoted is None else quoted.replace('""', '"'))
        at = cell.end()
        if end != ",":
            yield [] if row == [""] and quoted is None else row
            row, number = [], number + 1


def sheet_rows(files: DataFrame, content: str = "value") -> DataFrame:
    """Every row of the CSV texts in ``content``, beside the other columns of
    ``files``: row_number, header, cells and broken.

    The header is row 1, and is listed too; a row counts once however many line
    breaks its cells hold. A text whose quoting is broken gives a single row
    that says where, in ``broken``, and has no row_number.
    """
    keys = [c for c in files.columns if c != content]
    names = pa.list_(pa.string())

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed(file: pa.RecordBatch, first: int, header: list | None, rows: list, broken: str | None = None) -> pa.RecordBatch:
            n = len(rows)
            return pa.record_batch({
                **{k: file[k].take(pa.array([0] * n)) for k in keys},
                "row_number": pa.array([None if broken else first + i for i in range(n)], pa.int64()),
                "header": pa.array([header] * n, names), "cells": pa.array(rows, names), "broken": pa.array([broken] * n, pa.string())})

        for batch in batches:
            for place in range(len(batch)):
                file = batch.slice(place, 1)
                text = file[content][0].as_py() or ""
                try:
                    for _ in parse_csv(text):
                        pass
                except BrokenQuoting as error:
                    yield listed(file, 0, None, [None], str(error))
                    continue
                rows = parse_csv(text)
                header = next(rows, [])
                held, first = [header], 1
                for row in rows:
                    held.append(row)
                    if len(held) == ROWS_A_BATCH:
                        yield listed(file, first, header, held)
                        held, first = [], first + ROWS_A_BATCH
                if held:
                    yield listed(file, first, header, held)

    given = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in files.select(*keys).schema)
    return files.mapInArrow(split, given + "row_number long, header array<string>, cells array<string>, broken string")


def cell_of(name: str) -> Column:
    """A row's cell under the header ``name``, the first if it is repeated; NULL
    if the file or the row has none."""
    return F.get("cells", F.array_position("header", F.lit(name)) - 1)


def other_cells(columns: Sequence[str]) -> Column:
    """A row's cells that :func:`cell_of` gives to none of ``columns``, in file
    order, each with its header (NULL beyond the header's end)."""
    def named(value: Column, place: Column) -> Column:
        name = F.get("header", place)
        bound = name.isin(*columns) & (F.array_position("header", name) - 1 == place)
        return F.struct(name.alias("name"), value.alias("value"), F.coalesce(bound, F.lit(False)).alias("bound"))

    left = F.filter(F.transform("cells", named), lambda c: ~c["bound"])
    return F.transform(left, lambda c: F.struct(c["name"].alias("name"), c["value"].alias("value")))


def read_sheet_export(spark: SparkSession, root: str, worksheet: str, columns: Sequence[str] = CART_COLUMNS) -> DataFrame:
    """Every record of one worksheet's exports, as text.

    The CSV files lie in ``{root}/{worksheet}``, or in partition folders such as
    ``batch_id=7`` below it, whose values become columns. Each of ``columns`` is
    the cell under that header as typed, empty cells being empty text; cells
    under any other header are in ``other_cells``. Files with broken quoting are
    left out; :func:`broken_exports` lists them.
    """
    rows = sheet_rows(_files(spark, root, worksheet)).where("row_number > 1")
    kept = [c for c in rows.columns if c not in ("header", "cells", "broken")]
    return rows.select(*kept, *[cell_of(c).alias(c) for c in columns], other_cells(columns).alias("other_cells"))


def broken_exports(spark: SparkSession, root: str, worksheet: str) -> DataFrame:
    """The files that :func:`read_sheet_export` leaves out, and where the quoting
    of each breaks."""
    files = _files(spark, root, worksheet).withColumn("file", F.input_file_name())
    return sheet_rows(files).where("broken is not null").drop("row_number", "header", "cells")


def _files(spark: SparkSession, root: str, worksheet: str) -> DataFrame:
    return spark.read.text(os.path.join(root, worksheet), wholetext=True)
