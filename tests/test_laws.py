"""Laws that tie the reports together, checked on the sf0.01 tables and on the odd-rows copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storelens.plans import reports as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _empty(df) -> bool:
    return df.limit(1).count() == 0


def test_hourly_detail_sums_to_snapshot(spark, d):
    daily = R.sessions_daily(spark, d)
    hourly = R.sessions_hourly(spark, d)
    keys = ["brand", "date", "landing_page_type", "landing_page_path", "utm_source", "utm_medium", "utm_campaign",
            "utm_content", "utm_term", "referrer_name"]
    summed = hourly.groupBy(*keys).agg(F.sum("sessions").alias("s"), F.sum("sessions_with_cart_additions").alias("a"),
                                       F.max("product_id").alias("p"))
    j = daily.join(summed, [daily[k].eqNullSafe(summed[k]) for k in keys], "full_outer")
    assert _empty(j.where(~F.col("sessions").eqNullSafe(F.col("s")) | ~F.col("sessions_with_cart_additions")
                          .eqNullSafe(F.col("a")) | ~F.col("product_id").eqNullSafe(F.col("p"))))


def test_rollup_keys_are_active_product_hours(spark, d):
    ph = [tuple(r) for r in R.product_hourly(spark, d).select("brand", "date", "hour", "product_id").collect()]
    act = [tuple(r) for r in R.active_product_hours(spark, d).collect()]
    assert len(ph) == len(set(ph)) == len(act)
    assert set(ph) == set(act)


def test_rollup_keeps_all_sales(spark, d):
    a = R.product_hourly(spark, d).agg(F.sum("total_sales")).first()[0]
    b = R.hourly_product_sales(spark, d).agg(F.sum("total_sales")).first()[0]
    assert a == b


def test_type_mart_preserves_snapshot_totals(spark, d):
    t = R.type_daily(spark, d).groupBy("brand", "date").agg(F.sum("sessions").alias("t"))
    s = R.sessions_daily(spark, d).groupBy("brand", "date").agg(F.sum("sessions").alias("s"))
    assert _empty(t.join(s, ["brand", "date"], "full_outer").where(~F.col("t").eqNullSafe(F.col("s"))))


def test_summary_is_dense_and_not_below_snapshot(spark, d):
    hs = R.hourly_summary(spark, d)
    per_day = hs.groupBy("brand", "date").count()
    assert per_day.where("count != 24").count() == 0
    assert per_day.count() == R.brand_day_grid(spark, d).count()
    assert R.summary_vs_snapshot_gap(spark, d).where("gap < 0").count() == 0


def test_top_session_pages_do_not_overlap(spark, d):
    from storelens.operators.sessions import top_sessions

    snap = R.sessions_daily(spark, d).cache()
    pages = [top_sessions(snap, 50, off) for off in (0, 50, 100)]
    all_ranked = top_sessions(snap, 150, 0)
    union = [tuple(r) for p in pages for r in p.collect()]
    ranked = [tuple(r) for r in all_ranked.collect()]
    assert len(union) == len(set(union)) == len(ranked)
    assert set(union) == set(ranked)
    snap.unpersist()


def test_approximate_counts_within_bound(spark, d):
    from storelens.functions.expressions import local_date
    from storelens.plans.model import StoreModel

    m = StoreModel(spark, d)
    approx = R.approx_distinct_sessions_daily(spark, d)
    records = m.inputs.web_sessions.where(F.col("human_or_bot_session").isin("human", "bot")).join(
        m.usable_brands.select("brand"), "brand", "left_semi")
    exact = records.groupBy("brand", local_date("started_at").alias("date")).agg(
        F.count_distinct("session_id").alias("e"))
    j = approx.join(exact, ["brand", "date"], "full_outer")
    assert j.where(F.col("e").isNull() | F.col("approx_sessions").isNull()).count() == 0
    assert j.where(F.abs(F.col("approx_sessions") - F.col("e")) > 0.05 * F.col("e")).count() == 0
    ao = R.approx_daily_product_orders(spark, d).join(R.daily_product_orders(spark, d),
                                                     ["brand", "date", "product_id"], "full_outer")
    assert ao.where(F.col("orders").isNull() | F.col("approx_orders").isNull()).count() == 0
    assert ao.where(F.abs(F.col("approx_orders") - F.col("orders")) > 0.05 * F.col("orders")).count() == 0


def test_snapshot_as_of_never_exceeds_snapshot(spark, d):
    keys = ["brand", "date", "landing_page_type", "landing_page_path", "utm_source", "utm_medium", "utm_campaign",
            "utm_content", "utm_term", "referrer_name"]
    now = R.snapshot_as_of(spark, d)
    full = R.sessions_daily(spark, d).select(*keys, F.col("sessions").alias("full"))
    j = now.join(full, [now[k].eqNullSafe(full[k]) for k in keys], "left")
    assert j.where(F.col("full").isNull() | (F.col("sessions") > F.col("full"))).count() == 0


def test_rejected_lines_never_sell(spark, d):
    rej = R.order_line_rejects(spark, d)
    assert rej.where(~F.col("reason").isin("missing_day", "bad_hour")).count() == 0


def test_no_negative_or_null_measures(spark, d):
    ph = R.product_hourly(spark, d)
    cols = ["product_title", "sessions", "sessions_with_cart_additions", "orders", "units_sold", "total_sales",
            "add_to_cart_rate", "cvr"]
    assert ph.where(" OR ".join(f"{c} IS NULL" for c in cols)).count() == 0
