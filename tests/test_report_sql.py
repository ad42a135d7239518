"""Every report with an SQL statement returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from storelens.plans import reports
from storelens.plans.report_sql import names, report_sql
from tests.compare import assert_same, duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_report_sql(spark, name, scale):
    from tests.conftest import data_dir

    d = data_dir(scale)
    df = getattr(reports, name)(spark, d)
    con = duck(d)
    expected = duck_rows(con, f"SELECT * FROM ({report_sql(name)}) q")
    assert_same(spark_rows(df), expected, f"{name}@{scale}")
