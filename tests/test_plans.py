"""Plan shape: scoped reads push their filters into the Parquet scan and read only needed columns."""

from __future__ import annotations

import datetime as dt

from storelens.operators.sessions import filter_local_days
from storelens.plans.model import StoreModel
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_scope_reaches_the_scan(spark):
    m = StoreModel(spark, data_dir("sf0.001"))
    scoped = filter_local_days(m.inputs.web_sessions, dt.date(2026, 3, 2), dt.date(2026, 3, 8)).select("session_id")
    plan = _plan(scoped)
    assert "PushedFilters: [IsNotNull(started_at), GreaterThanOrEqual(started_at" in plan
    assert "ReadSchema: struct<session_id:bigint,started_at:timestamp>" in plan


def test_sales_rollup_reads_only_line_columns_it_needs(spark):
    m = StoreModel(spark, data_dir("sf0.001"))
    plan = _plan(m.hourly_product_sales)
    assert "exported_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "IsNotNull(order_id)" in plan


def test_small_sides_are_broadcast(spark):
    m = StoreModel(spark, data_dir("sf0.001"))
    plan = _plan(m.sessions_daily)
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_hourly_totals_filter_at_the_scan_and_skip_the_dimensions(spark):
    plan = _plan(StoreModel(spark, data_dir("sf0.001")).sessions_by_hour)
    scan = next(line for line in plan.split("\n") if "FileScan" in line and "session_id" in line)
    assert "In(human_or_bot_session, [bot,human])" in scan
    assert "landing_page_path" not in scan and "utm_source" not in scan


def test_report_rows_read_only_their_report_and_days(spark):
    m = StoreModel(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # plans cut long filter lists short
    try:
        plan = _plan(m.report_rows("daily", (dt.date(2026, 3, 2), dt.date(2026, 3, 8))))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.split("\n") if "FileScan" in line and "fetch_id" in line]
    assert scans and all("EqualTo(report,daily)" in s and "GreaterThanOrEqual(report_date,2026-03-02)" in s for s in scans)
