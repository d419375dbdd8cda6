"""CSV readers: headers bound by name, strict parsing, inferred types
widened to 64 bits, and worksheet exports read as text cells."""

from __future__ import annotations

import os
import tempfile

import pytest

from cartlens.schema import CART_COLUMNS, CUSTOMERS
from cartlens.sources.files import read_csv_table, read_inferred
from cartlens.sources.sheets import broken_exports, read_sheet_export


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_table_binds_header_by_name(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    path = _write(d, "customers.csv", "age,customer_id,gender,city,device\n30,1,Female,Alpha,Mobile\n")
    with pytest.raises(Exception):
        read_csv_table(spark, path, CUSTOMERS).collect()
    good = _write(d, "good.csv", "customer_id,age,gender,city,device\n1,30,Female,Alpha,Mobile\n")
    assert [tuple(r) for r in read_csv_table(spark, good, CUSTOMERS).collect()] == [(1, 30, "Female", "Alpha", "Mobile")]


def test_csv_table_fails_on_bad_value(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    path = _write(d, "c.csv", "customer_id,age,gender,city,device\nx,30,Female,Alpha,Mobile\n")
    with pytest.raises(Exception):
        read_csv_table(spark, path, CUSTOMERS).collect()


def test_inferred_integers_are_long(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    path = _write(d, "s.csv", "cart_id,cart_value\n7,1.5\n")
    df = read_inferred(spark, path)
    assert dict(df.dtypes) == {"cart_id": "bigint", "cart_value": "double"}


def test_sheet_export_cells_stay_text(spark):
    d = tempfile.mkdtemp(prefix="sheet-")
    os.makedirs(os.path.join(d, "carts"))
    _write(os.path.join(d, "carts"), "export-1.csv", 'cart_id,cart_value,traffic_source\n 007 ,"1,234.00",\n')
    row = read_sheet_export(spark, d, "carts").collect()[0]
    assert (row.cart_id, row.cart_value, row.traffic_source) == (" 007 ", "1,234.00", "")


def test_each_export_is_bound_by_its_own_header(spark):
    d = tempfile.mkdtemp(prefix="sheet-")
    files = {
        1: b'cart_id,customer_id,note\r\n1,7,"a ""b"",\r\nc"\r\n\r\n2,8,x,y\r\n',
        2: b"customer_id,cart_id,cart_id\n7,1\r9,5\n",
        3: b'cart_id\n"open\n',
        4: b"",
        5: b"cart_id\n 3\n",
    }
    for batch, text in files.items():
        os.makedirs(os.path.join(d, "carts", f"batch_id={batch}"))
        with open(os.path.join(d, "carts", f"batch_id={batch}", "sheet.csv"), "wb") as f:
            f.write(text)
    df = read_sheet_export(spark, d, "carts")
    assert df.columns == ["batch_id", "row_number", *CART_COLUMNS, "other_cells"]
    got = {(r.batch_id, r.row_number): (r.cart_id, r.customer_id, r.product_id, [tuple(c) for c in r.other_cells]) for r in df.collect()}
    assert got == {
        (1, 2): ("1", "7", None, [("note", 'a "b",\r\nc')]),
        (1, 3): (None, None, None, []),
        (1, 4): ("2", "8", None, [("note", "x"), (None, "y")]),
        (2, 2): ("1\r9", "7", None, [("cart_id", "5")]),
        (5, 2): (" 3", None, None, []),
    }
    broken = broken_exports(spark, d, "carts").collect()
    assert [(r.batch_id, r.broken) for r in broken] == [(3, "row 2, cell 1")] and broken[0].file.endswith("sheet.csv")
