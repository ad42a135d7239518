"""Sessions grouped by brand and day: same rows as without grouping, and stored without another shuffle."""

from __future__ import annotations

import datetime as dt

from storelens import schemas
from storelens.operators import mapping as M
from storelens.operators import marts
from storelens.operators import sessions as S

UTC = dt.timezone.utc


def records(spark, rows):
    """Made-up session records from (session_id, brand, day started, day received)."""
    filled = [{"session_id": i, "brand": b, "started_at": dt.datetime(2026, 3, s, 9, tzinfo=UTC), "received_at": dt.datetime(2026, 3, r, 10, tzinfo=UTC),
               "human_or_bot_session": "human", "landing_page_path": f"/{b}/{s}"} for i, b, s, r in rows]
    fields = schemas.WEB_SESSIONS.fields
    return spark.createDataFrame([tuple(x.get(f.name) for f in fields) for x in filled], schemas.T.StructType([schemas.T.StructField(f.name, f.dataType) for f in fields]))


def test_one_record_per_session_across_days_and_brands(spark):
    df = records(spark, [(1, "a", 3, 3), (1, "a", 3, 5), (2, "a", 4, 6), (2, "b", 4, 5), (2, "a", 5, 5), (3, "b", 4, 4), (None, "a", 3, 4), (None, "b", 5, 5)])
    got = S.one_record_per_session_by_day(df).drop("date")
    want = S.one_record_per_session(df)
    assert sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))


def test_snapshot_and_marts_need_no_shuffle_of_sessions(spark):
    chosen = M.beside_traffic(spark.createDataFrame([("a", "/a/3", "p1", "Tea", "Drinks")], "brand string, path_key string, product_id string, title string, product_type string"))
    brands = spark.createDataFrame([("a",), ("b",)], "brand string")
    sessions = S.one_record_per_session_by_day(S.countable(records(spark, [(i, "ab"[i % 2], 3 + i % 5, 9) for i in range(50)]), brands))
    counted = S.counted_sessions(sessions, brands, require_path=True, one_per_session=True)
    by_type = marts.type_daily(S.sessions_daily(counted, chosen, with_type=True))
    assert sum(r["sessions"] for r in by_type.collect()) == 50
    assert "hashpartitioning(" not in by_type._jdf.queryExecution().executedPlan().toString()
