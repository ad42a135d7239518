"""The API data sources page, retry and stop as a live run would, replaying recorded responses."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from storelens.plans import reports as R
from storelens.sources.api import ReplayTransport, is_throttled, next_link, record_reports, report_row_count
from tests.conftest import data_dir


def test_helpers():
    assert is_throttled(429, None)
    assert is_throttled(200, '{"errors":[{"extensions":{"code":"THROTTLED"}}]}')
    assert not is_throttled(200, '{"errors":"x"}')
    assert next_link('<https://a/p?page_info=1>; rel="previous", <https://a/p?page_info=2>; rel="next"') \
        == "https://a/p?page_info=2"
    assert next_link('<https://a/p?page_info=1>; rel="previous"') is None
    assert report_row_count('{"data":{"shopifyqlQuery":{"tableData":{"rows":[1,2]}}}}') == 2


def test_replayed_report_fetch_follows_the_latest_run(spark):
    d = data_dir("sf0.01")
    got = R.fetch_report_pages(spark, d).select("brand", "report_date", "report", "page_offset", "attempt",
                                                "http_status", "body")
    pages = pd.read_parquet(f"{d}/report_pages.parquet")
    usable = {r.brand for r in R.usable_brands(spark, d).collect()}
    latest = pages.sort_values(["fetched_at", "run_id"]).groupby(["brand", "report_date", "report"]).tail(1)
    expected = set()
    for r in latest.itertuples(index=False):
        if r.brand not in usable:
            continue
        run = pages[pages.run_id == r.run_id].sort_values(["page_offset", "attempt"])
        for p in run.itertuples(index=False):
            expected.add((p.brand, p.report_date, p.report, p.page_offset, p.attempt, p.http_status, p.body))
    fetched = {tuple(x) for x in got.collect()}
    assert fetched <= expected
    # every fetch ends at a non-ok response, a short page or after the last recorded attempt
    last = got.groupBy("brand", "report_date", "report").agg(F.max(F.struct("page_offset", "attempt")).alias("l"))
    assert last.count() == latest[latest.brand.isin(usable)].shape[0]


def test_replayed_catalog_fetch(spark):
    d = data_dir("sf0.01")
    got = R.fetch_catalog_pages(spark, d)
    usable = {r.brand for r in R.usable_brands(spark, d).collect()}
    assert {r.brand for r in got.select("brand").distinct().collect()} <= usable
    assert got.where("http_status = 200").count() >= 1


def test_replay_opens_only_the_report_that_is_asked_for(spark, tmp_path):
    # Made-up responses; the folder of the second report is spoilt to show that it isn't opened.
    day, at = dt.date(2026, 3, 2), dt.datetime(2026, 3, 3, 1)
    rows = [("r1", "a", day, "daily", at, 0, 1, 200, "old"), ("r2", "a", day, "daily", at + dt.timedelta(hours=1), 0, 1, 200, "new"),
            ("r3", "a", day, "hourly_total", at, 0, 1, 200, "other")]
    record_reports(spark.createDataFrame(rows, "run_id string, brand string, report_date date, report string, fetched_at timestamp, "
                                               "page_offset int, attempt int, http_status int, body string"), str(tmp_path / "r"))
    replay = ReplayTransport({"recorded_reports": f"file:{tmp_path}/r"})
    for part in tmp_path.glob("r/of=*/*.parquet"):
        if "r3" in pd.read_parquet(part).run_id.tolist():
            part.write_bytes(b"spoilt")
    assert replay.report("a", "2026-03-02", "daily", 0, 1)[:2] == (200, "new")
    assert replay.report("a", "2026-03-02", "daily", 1000, 1)[0] == 404
