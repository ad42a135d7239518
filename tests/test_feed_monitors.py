"""The fetch plan, catalog history and report comparison, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from storelens.operators import mapping as M
from storelens.operators import monitoring as Q
from storelens.sources.report_queries import plan_report_fetches

DAY = dt.date(2026, 3, 2)


def test_reports_without_a_complete_run_are_planned(spark):
    audit = spark.createDataFrame([("x", DAY, "daily", False), ("x", DAY, "daily", True), ("x", DAY, "hourly_total", False), ("y", DAY, "hourly_detail", True)],
                                  "brand string, report_date date, report string, complete boolean")
    brands = spark.createDataFrame([("x",)], "brand string")
    plan = {(r.date, r.report): r for r in plan_report_fetches(audit, brands, "2026-03-02", "2026-03-03", dt.date(2026, 3, 3)).collect()}
    next_day = dt.date(2026, 3, 3)
    assert {k: r.runs for k, r in plan.items()} == {(DAY, "hourly_detail"): 0, (DAY, "hourly_total"): 1, (next_day, "daily"): 0,
                                                     (next_day, "hourly_detail"): 0, (next_day, "hourly_total"): 0}
    assert plan[DAY, "hourly_total"].query == (
        "FROM sessions SHOW hour_of_day, sessions, sessions_with_cart_additions WHERE human_or_bot_session IN ('human', 'bot') GROUP BY hour_of_day "
        "WITH TIMEZONE 'Asia/Kolkata' SINCE 2026-03-02T00:00:00 UNTIL 2026-03-02T23:59:59 ORDER BY hour_of_day ASC LIMIT 1000 "
        "VISUALIZE sessions, sessions_with_cart_additions TYPE list_with_dimension_values")
    assert " WITH TIMEZONE 'Asia/Kolkata' DURING today ORDER BY sessions DESC " in plan[next_day, "daily"].query
    assert "WHERE landing_page_path IS NOT NULL AND human_or_bot_session" in plan[next_day, "hourly_detail"].query


def test_history_has_a_period_for_each_state_and_gaps_where_a_product_is_missing(spark):
    at = [dt.datetime(2026, 3, d) for d in range(1, 7)]
    audit = spark.createDataFrame([("b", i, t, i != 3) for i, t in enumerate(at)], "brand string, sync_id long, started_at timestamp, complete boolean")
    # (sync, title): listed in 0 and 1, another state in 2 (after an earlier one), sync 3 is incomplete, missing in 4, back in 5.
    listed = [(0, "A"), (1, "A"), (2, "A"), (2, "B"), (3, "C"), (5, "B")]
    products = spark.createDataFrame([("b", s, at[s], i, i, 7, "h", title, "", None) for i, (s, title) in enumerate(listed)],
                                     "brand string, sync_id long, fetched_at timestamp, fetch_id long, position int, product_id long, handle string, "
                                     "title string, status string, product_type string")
    got = sorted((r.first_sync_id, r.valid_from, r.valid_to, r.title, r.status) for r in M.product_history(products, audit).collect())
    assert got == [(0, at[0], at[2], "A", None), (2, at[2], at[4], "B", None), (5, at[5], None, "B", None)]


def test_report_feed_is_compared_per_brand_day(spark):
    keys = "brand string, date date, hour int, product_id string, sessions long, sessions_with_cart_additions long"
    ours = spark.createDataFrame([("x", DAY, 1, "a", 5, 1), ("x", DAY, 2, "a", 3, 0), ("y", DAY, 1, "a", 2, 2)], keys)
    theirs = spark.createDataFrame([("x", DAY, 1, "a", 4, 1), ("x", DAY, 2, "a", 0, 0), ("x", DAY, 3, "b", 9, 2)], keys)
    grid = spark.createDataFrame([("x", DAY), ("y", DAY), ("z", DAY)], "brand string, date date")
    runs = grid.where("brand in ('x', 'z')")
    got = {r.brand: tuple(r)[2:] for r in Q.product_hourly_vs_report(ours, theirs, runs, grid).collect()}
    assert got == {"x": (True, 8, 1, 13, 3, -5, 1, 1), "y": (False, 2, 2, None, None, None, None, None), "z": (True, 0, 0, 0, 0, 0, 0, 0)}
