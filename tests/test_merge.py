"""The staged insert-only merge: replays, stops and restarts, view
freshness and schema checks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from cartlens import jobs
from cartlens.ingest.dimensions import load_dimension
from cartlens.schema import CARTS, CUSTOMERS, SHEET_EXPORTS, SchemaMismatch
from tests.conftest import rows_equal, table_dir


def _line(batch, row, key, value, when="2025-10-01 00:00:00"):
    return (batch, row, dt.datetime(2025, 10, batch % 28 + 1), key, "1", "2", "2025-01-05 10:00:00", value,
            "1", "10", "Ads", "0")


def _exports(spark, lines):
    return spark.createDataFrame(lines, SHEET_EXPORTS)


def _carts(spark, rows):
    return spark.createDataFrame(rows, CARTS)


def test_dimension_load_keeps_old_copy_on_bad_input(spark):
    root = tempfile.mkdtemp(prefix="dims-")
    name = f"dim_{uuid.uuid4().hex[:8]}"
    good = spark.createDataFrame([(1, 30, "Female", "A", "Mobile")], CUSTOMERS)
    load_dimension(spark, good, CUSTOMERS, name, root).collect()
    bad = spark.createDataFrame([("x", 30, "F", "A", "Mobile")],
                                "customer_id string, age bigint, gender string, city string, device string")
    with pytest.raises(Exception):
        load_dimension(spark, bad, CUSTOMERS, name, root).collect()
    with pytest.raises(SchemaMismatch):
        load_dimension(spark, good.drop("city"), CUSTOMERS, name, root)
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, 30, "Female", "A", "Mobile")]
    again = load_dimension(spark, good, CUSTOMERS, name, root).collect()
    assert tuple(again[0]) == (name, 1, 1, 0)


def test_views_show_a_dimension_loaded_after_them(spark):
    root = tempfile.mkdtemp(prefix="dims-")
    name = f"dim_{uuid.uuid4().hex[:8]}"
    rows = [(1, 30, "Female", "A", "Mobile"), (2, 40, "Male", "B", "Desktop")]
    load_dimension(spark, spark.createDataFrame(rows[:1], CUSTOMERS), CUSTOMERS, name, root)
    spark.table(name).groupBy("device").count().createOrReplaceTempView(f"{name}_devices")
    assert spark.table(f"{name}_devices").count() == 1
    load_dimension(spark, spark.createDataFrame(rows, CUSTOMERS), CUSTOMERS, name, root)
    assert spark.table(f"{name}_devices").count() == 2
    load_dimension(spark, spark.createDataFrame([], CUSTOMERS), CUSTOMERS, name, root)
    assert spark.table(f"{name}_devices").count() == 0


def test_a_restarted_job_finds_its_folder(spark, data_root):
    folder = table_dir(data_root, "sf0.001")
    once = jobs.cart_sheet_merge_restart(spark, folder)
    files = set(once.inputFiles())
    again = jobs.cart_sheet_merge_restart(spark, folder)
    assert set(again.inputFiles()) == files
    ok, why = rows_equal(again.collect(), jobs.cart_sheet_merge(spark, folder).collect())
    assert ok, why
