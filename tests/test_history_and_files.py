"""Cart histories and the loading of whole CSV worksheet files."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from cartlens.ingest.sheet_files import load_report, load_sheet_files, read_sheet_files
from cartlens.plans import history, kpis, quality
from cartlens.schema import CART_COLUMNS, CARTS, CUSTOMERS, SHEET_EXPORTS, align
from tests.fixture_tables import frames

DAY = dt.datetime(2025, 3, 1)


def cart(cart_id, value="5.00", abandoned=0, at=DAY, source="Ads", loaded=DAY):
    return (cart_id, 1, 1, at, Decimal(value), 1, 5, source, abandoned, loaded)


def test_versions_follow_every_change(spark):
    carts = spark.createDataFrame(
        [cart(1, abandoned=1), cart(1, abandoned=1), cart(2, source=None), cart(None)], CARTS)
    line = ["1", "1", "2025-03-01", "5.00", "1", "5", "Ads"]
    at = [DAY + dt.timedelta(days=n) for n in range(4)]
    exports = spark.createDataFrame(
        [(1, 2, at[1], "1", *line, "0"), (2, 2, at[2], "1", *line, "0"), (3, 2, at[3], "1", *line, "1"),
         (1, 3, at[1], "2", *line[:-1], "", "0")], SHEET_EXPORTS)
    got = history.cart_versions(carts, exports).select("cart_id", "version", "abandoned", "valid_from", "valid_to")
    assert sorted(tuple(r) for r in got.collect() if r.cart_id == 1) == [
        (1, 1, 1, DAY, at[1]), (1, 2, 0, at[1], at[3]), (1, 3, 1, at[3], None)]
    assert [tuple(r) for r in got.where("cart_id = 2").collect()] == [(2, 1, 0, DAY, None)]
    assert got.count() == 4


def csv_text(rows, columns=CART_COLUMNS, end="\r\n"):
    return end.join([",".join(columns), *[",".join(r[c] for c in columns) for r in rows]]) + end


def sheet_row(cart_id, source="Ads", value="7.50"):
    return dict(zip(CART_COLUMNS, [cart_id, "1", "1", "01/03/2025", value, "1", "5", source, "0"]))


def test_sheet_files_load(spark, tmp_path):
    carts = spark.createDataFrame([cart(1)], CARTS)
    turned = tuple(reversed(CART_COLUMNS))
    rows = [sheet_row("1"), sheet_row("2", '"Ads, ""new""\r\nsee call"'), sheet_row("3"), sheet_row("3", value="8"),
            sheet_row("4", value="N/A"), sheet_row("")]
    files = spark.createDataFrame(
        [
            (1, DAY, csv_text(rows, turned)),
            (2, DAY, csv_text([sheet_row("3"), sheet_row("5")], end="\n") + "6,1\n"),
            (3, DAY, csv_text([sheet_row("7")], CART_COLUMNS[1:])),
            (4, DAY, csv_text([])),
            (5, DAY, csv_text([sheet_row("8", '"open')])),
            (6, DAY, ""),
        ], "batch_id bigint, exported_at timestamp, content string")
    out = str(tmp_path / "load")
    got = load_sheet_files(files, carts, out)
    assert got.columns == [*[f.name for f in CARTS.fields], "batch_id", "row_number"]
    found = {(r.cart_id, r.batch_id, r.row_number): r for r in got.collect()}
    assert set(found) == {(1, None, None), (2, 1, 3), (3, 1, 4), (3, 1, 5), (None, 1, 7), (5, 2, 3)}
    assert found[2, 1, 3].traffic_source == 'Ads, "new"\r\nsee call'
    assert found[3, 1, 5].cart_value == Decimal("8.00") and found[3, 1, 5].loaded_at == DAY
    held = spark.read.parquet(out + "/quarantine").collect()
    assert {(r.batch_id, r.row_number, r.raw_value) for r in held} == {(1, 6, "N/A"), (2, 4, None)}
    report = {r.batch_id: r for r in load_report(spark, out).collect()}
    assert {b for b, r in report.items() if r.refused} == {3, 5, 6}
    assert (report[1].rows_read, report[1].rows_staged, report[1].rows_inserted) == (6, 5, 4)


def test_sheet_files_are_read_whole(spark, tmp_path):
    content = csv_text([sheet_row("1", '"Ads\r\nsee call"')])
    folder = tmp_path / "batch_id=7" / "exported_at=2025-03-01 00%3A00%3A00"
    folder.mkdir(parents=True)
    (folder / "sheet.csv").write_bytes(content.encode())
    assert [tuple(r) for r in read_sheet_files(spark, str(tmp_path)).collect()] == [(7, DAY, content)]


@pytest.mark.parametrize("age", [30.9, float("inf")])
def test_align_refuses_values_that_lose_digits(spark, age):
    given = "customer_id bigint, age double, gender string, city string, device string"
    whole = spark.createDataFrame([(1, 30.0, None, None, None), (2, None, None, None, None)], given)
    assert [r.age for r in align(whole, CUSTOMERS).collect()] == [30, None]
    with pytest.raises(Exception):
        align(spark.createDataFrame([(1, age, None, None, None)], given), CUSTOMERS).collect()


def test_rate_and_share_reads_carts_once(spark, tmp_path):
    carts, customers, products = frames(spark)
    carts.write.parquet(str(tmp_path / "carts"))
    stored = spark.read.parquet(str(tmp_path / "carts"))
    for df in (kpis.abandonment_by_traffic_source(stored), kpis.abandonment_by_cart_value(stored),
               quality.abandonment_by_channel(stored)):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        # Only scans that ran have the step that turns their columns into rows.
        assert len(re.findall(r"ColumnarToRow\n[^\n]*FileScan", plan)) == 1, plan
