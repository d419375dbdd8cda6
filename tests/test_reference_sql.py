"""Every query with reference SQL returns the same rows in Spark as the SQL
does in DuckDB, on sf0.01 and on the table copy with odd rows."""

from __future__ import annotations

import pytest

from cartlens import catalog
from cartlens.plans.reference_sql import names, reference_sql
from tests.conftest import duck, rows_equal, table_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, data_root, dataset, name):
    folder = table_dir(data_root, dataset)
    got = catalog.JOBS[name](spark, folder)
    con = duck(folder)
    want_rel = con.execute(reference_sql(name))
    want_cols = [d[0] for d in want_rel.description]
    want = want_rel.fetchall()
    assert got.columns == want_cols
    ok, why = rows_equal(got.collect(), want)
    assert ok, why
