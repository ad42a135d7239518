"""Jobs store exactly what the reports compute, replace whole brand-days and can be rerun."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storelens import schemas
from storelens.plans import reports as R
from storelens.plans.jobs import DAILY_OUTPUTS, StoreJobs
from tests.compare import spark_rows
from tests.conftest import data_dir

START, END, TODAY = "2026-03-02", "2026-04-30", "2026-04-13"


@pytest.fixture(scope="module")
def d():
    return data_dir("sf0.001")


def _table(jobs, name):
    return jobs.wh.read(name).select(*schemas.STORED[name].fieldNames())


def test_refresh_daily_stores_the_reports_and_reruns_unchanged(spark, d):
    jobs = StoreJobs(spark, d, tempfile.mkdtemp(prefix="wh-"))
    first = spark_rows(jobs.refresh_daily(START, END, TODAY))
    expected = {
        "sessions_daily": R.sessions_daily(spark, d),
        "type_daily": R.type_daily(spark, d),
        "path_daily": R.path_daily(spark, d),
        "campaign_daily": R.campaign_daily(spark, d),
        "hourly_summary": R.hourly_summary(spark, d, START, END),
    }
    window = (F.col("date") >= F.lit(dt.date(2026, 3, 2))) & (F.col("date") <= F.lit(dt.date(2026, 4, 30)))
    stored = {}
    for name, df in expected.items():
        stored[name] = spark_rows(_table(jobs, name))
        want = spark_rows(df.where(window).select(*schemas.STORED[name].fieldNames()))
        assert stored[name] == want, name
    second = spark_rows(jobs.refresh_daily(START, END, TODAY))
    assert first == second
    for name in expected:
        assert spark_rows(_table(jobs, name)) == stored[name], name
    summary_counts = [r for r in first if r[2] == "hourly_summary"]
    assert {r[3] for r in summary_counts} == {24}


def _written_at(jobs, name):
    return {(r.brand, r.date): r.written_at for r in jobs.wh.read(name, hidden=True).select("brand", "date", "written_at").distinct().collect()}


def test_correcting_the_attribution_rewrites_only_the_days_it_changes(spark, d):
    jobs = StoreJobs(spark, d, tempfile.mkdtemp(prefix="wh-"))
    jobs.rebuild("2026-03-02", "2026-03-08", TODAY)
    assert jobs.reattribute_history().count() == 0
    tables = [n for n in schemas.STORED if n != "hourly_summary"]
    right = {name: spark_rows(_table(jobs, name)) for name in tables}
    # Store an older attribution for one brand-day: a path without product, and one with another type.
    snapshot = jobs.wh.read("sessions_daily", hidden=True).checkpoint()
    brand, day = snapshot.where("product_id is not null").orderBy("brand", "date").select("brand", "date").first()
    paths = [r[0] for r in snapshot.where((F.col("brand") == brand) & (F.col("date") == day) & F.col("product_id").isNotNull())
             .select("landing_page_path").distinct().orderBy("landing_page_path").limit(2).collect()]
    lost, retyped = F.col("landing_page_path") == paths[0], F.col("landing_page_path") == paths[-1]
    old = snapshot.withColumns({
        "product_type": F.when(lost, None).when(retyped, F.lit("an older type")).otherwise(F.col("product_type")),
        "product_id": F.when(lost, None).otherwise(F.col("product_id")), "product_title": F.when(lost, None).otherwise(F.col("product_title"))})
    one_day = spark.createDataFrame([(brand, day)], "brand string, date date")
    jobs.wh.replace_days(old, "sessions_daily", one_day)
    stamps = {name: _written_at(jobs, name) for name in tables}
    rows = snapshot.where((F.col("brand") == brand) & (F.col("date") == day) & F.col("landing_page_path").isin(paths))
    (found,) = jobs.reattribute_history().collect()
    assert (found.brand, found.date, found.changed_rows) == (brand, day, rows.count())
    assert found.gained_sessions == rows.where(lost).agg(F.sum("sessions")).first()[0] <= found.changed_sessions
    for name in tables:
        assert spark_rows(_table(jobs, name)) == right[name], name
        now = _written_at(jobs, name)
        assert now.pop((brand, day)) > stamps[name].pop((brand, day)) and now == stamps[name], name
    assert jobs.reattribute_history().count() == 0


def test_upgrade_tells_a_missing_column_from_a_null(spark, d):
    jobs = StoreJobs(spark, d, tempfile.mkdtemp(prefix="wh-"))
    days = [dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
    rate = Decimal("0.5000")
    old = spark.createDataFrame([("b", days[0], "Product", 4, 2, rate)], "brand string, date date, landing_page_type string, sessions long, "
                                "sessions_with_cart_additions long, add_to_cart_rate decimal(18,4)")
    old.write.partitionBy("brand", "date").parquet(jobs.wh.path("type_daily"))
    new = spark.createDataFrame([("b", days[1], "Product", None, 4, 2, rate)], schemas.T.StructType(
        [schemas.T.StructField(f.name, f.dataType) for f in schemas.TYPE_DAILY]))
    jobs.wh.replace_days(new, "type_daily", new.select("brand", "date"))
    mapping = spark.createDataFrame([("b", "/products/x", "7", "active", "X", None)],
                                    "brand string, landing_page_path string, product_id string, status string, title string, last_synced_at timestamp")
    jobs.wh.write_version(mapping, "product_mapping")
    before = _written_at(jobs, "type_daily")
    jobs.upgrade_tables()
    got = {r.date: r.product_type for r in jobs.wh.read("type_daily").collect()}
    assert got == {days[0]: "Unknown", days[1]: None}
    stamps = _written_at(jobs, "type_daily")
    assert stamps["b", days[1]] == before["b", days[1]]
    assert jobs.stored_mapping().first().product_type is None and jobs.wh.versions("product_mapping") == [1, 2]
    assert "product_type" in spark.read.parquet(jobs.wh.path("product_mapping/version=2")).columns
    jobs.upgrade_tables()
    assert _written_at(jobs, "type_daily") == stamps and jobs.wh.versions("product_mapping") == [1, 2]


def test_rebuilding_a_brand_leaves_the_others_alone(spark, d):
    root = tempfile.mkdtemp(prefix="wh-")
    every = StoreJobs(spark, d, root)
    every.refresh_daily("2026-03-02", "2026-03-03", TODAY)
    tag, index = every.model.usable_brands.orderBy("brand").select("brand", "brand_index").first()
    before = {name: (spark_rows(_table(every, name)), _written_at(every, name)) for name in DAILY_OUTPUTS}
    held = StoreJobs(spark, d, root, brand=tag, brand_index=index).rebuild("2026-03-02", "2026-03-03", TODAY).collect()
    assert {(r.brand, r.output) for r in held} == {(tag, name) for name in schemas.STORED} and len(held) == 14
    for name, (rows, stamps) in before.items():
        assert spark_rows(_table(every, name)) == rows, name
        now = _written_at(every, name)
        assert {k for k in now if now[k] != stamps[k]} == {k for k in now if k[0] == tag}, name
    empty = tempfile.mkdtemp(prefix="wh-")
    with pytest.raises(ValueError):
        StoreJobs(spark, d, empty, brand=tag, brand_index=index + 1).rebuild("2026-03-02", "2026-03-03", TODAY)
    assert not os.listdir(empty)


def test_backfill_from_report_pages_keeps_incomplete_days(spark, d):
    jobs = StoreJobs(spark, d, tempfile.mkdtemp(prefix="wh-"))
    res = jobs.backfill_from_report_pages(START, END)
    audit = R.audit_report_pages(spark, d)
    complete_daily = {(r.brand, r.report_date) for r in audit.where("complete AND report = 'daily'").collect()}
    replaced = {(r.brand, r.date) for r in res.where("output = 'sessions_daily' AND replaced").collect()}
    usable = {r.brand for r in R.usable_brands(spark, d).collect()}
    assert replaced == {k for k in complete_daily if k[0] in usable and START <= k[1].isoformat() <= END}
    assert res.where("NOT replaced AND rows_written IS NOT NULL").count() == 0
    snap = spark_rows(_table(jobs, "sessions_daily"))
    want = spark_rows(R.report_snapshot(spark, d).where(
        F.col("date").between(F.lit(dt.date(2026, 3, 2)), F.lit(dt.date(2026, 4, 30))))
        .select(*schemas.SESSIONS_DAILY.fieldNames()))
    assert snap == want
    again = jobs.backfill_from_report_pages(START, END)
    assert spark_rows(again) == spark_rows(res)


def test_refresh_product_hourly_matches_report(spark, d):
    jobs = StoreJobs(spark, d, tempfile.mkdtemp(prefix="wh-"))
    jobs.refresh_product_hourly(START, END, TODAY)
    window = F.col("date").between(F.lit(dt.date(2026, 3, 2)), F.lit(dt.date(2026, 4, 30)))
    got = spark_rows(_table(jobs, "product_hourly"))
    want = spark_rows(R.product_hourly(spark, d).where(window).select(*schemas.PRODUCT_HOURLY.fieldNames()))
    assert got == want


def test_refresh_mapping_equals_upsert_and_records_complete_syncs(spark, d):
    jobs = StoreJobs(spark, d, tempfile.mkdtemp(prefix="wh-"))
    stored = spark_rows(jobs.refresh_mapping(TODAY))
    assert stored == spark_rows(R.upsert_mapping(spark, d).select(*schemas.PRODUCT_MAPPING.fieldNames()))
    assert spark_rows(jobs.job_state()) == spark_rows(R.catalog_sync_state(spark, d))
    assert spark_rows(jobs.refresh_mapping(TODAY)) == stored


def test_refresh_today_sees_only_visible_records(spark, d):
    jobs = StoreJobs(spark, d, tempfile.mkdtemp(prefix="wh-"))
    res = jobs.refresh_today("2026-04-10 14:00:00")
    assert {r.date for r in res.collect()} == {dt.date(2026, 4, 10)}
    got = spark_rows(_table(jobs, "sessions_daily"))
    want = spark_rows(R.snapshot_as_of(spark, d).select(*schemas.SESSIONS_DAILY.fieldNames()))
    assert got == want


def test_a_job_can_run_for_one_brand(spark, d):
    brand = sorted(r.brand for r in R.usable_brands(spark, d).collect())[0]
    jobs = StoreJobs(spark, d, tempfile.mkdtemp(prefix="wh-"), brand=brand)
    got = jobs.refresh_hourly_summary("2026-03-02", "2026-03-03")
    want = R.hourly_summary(spark, d, "2026-03-02", "2026-03-03").where(F.col("brand") == F.lit(brand))
    assert spark_rows(got) == spark_rows(want.select(*got.columns))
    with pytest.raises(ValueError):
        StoreJobs(spark, d, tempfile.mkdtemp(prefix="wh-"), brand="no such brand")


def test_report_summary_gives_24_rows_per_chosen_run(spark, d):
    summary = R.report_hourly_summary(spark, d)
    audit = R.audit_report_pages(spark, d)
    usable = {r.brand for r in R.usable_brands(spark, d).collect()}
    runs = {(r.brand, r.report_date) for r in audit.where("complete AND report = 'hourly_total'").collect()
            if r.brand in usable}
    per_day = {(r.brand, r.date): r["count"] for r in summary.groupBy("brand", "date").count().collect()}
    assert set(per_day) == runs and set(per_day.values()) <= {24}


def test_refresh_today_skips_while_another_run_holds_the_lock(spark, d):
    jobs = StoreJobs(spark, d, tempfile.mkdtemp(prefix="wh-"))
    held = jobs._take_lock("refresh_today", 120)
    assert held is not None
    assert jobs.refresh_today("2026-04-10 14:00:00") is None
    jobs.wh._fs(held.toString())[1].delete(held, False)
    assert jobs.refresh_today("2026-04-10 14:00:00") is not None


def test_refresh_mapping_applies_only_new_pages(spark, d):
    root = tempfile.mkdtemp(prefix="wh-")
    full = spark_rows(R.upsert_mapping(spark, d).select(*schemas.PRODUCT_MAPPING.fieldNames()))
    first = StoreJobs(spark, d, root)
    pages = first.model.inputs.catalog_pages
    times = sorted(r[0] for r in pages.select("fetched_at").collect())
    # The first run sees the older half of the landed pages, the second run all of them.
    first.model.inputs.__dict__["catalog_pages"] = pages.where(F.col("fetched_at") <= F.lit(times[len(times) // 2]))
    first.refresh_mapping(TODAY)
    assert spark_rows(StoreJobs(spark, d, root).refresh_mapping(TODAY)) == full
    assert spark_rows(StoreJobs(spark, d, root).refresh_mapping(TODAY)) == full


def test_refresh_mapping_skips_brands_synced_today(spark, d):
    jobs = StoreJobs(spark, d, tempfile.mkdtemp(prefix="wh-"))
    jobs.refresh_mapping(TODAY)
    synced = {r.brand for r in jobs.job_state().where(F.col("key_value") == TODAY).collect()}
    assert synced
    stored = jobs.stored_mapping()
    jobs.wh.write_version(stored.withColumn("title", F.lit("kept")), "product_mapping")
    titles = {(r.brand, r.title) for r in jobs.refresh_mapping(TODAY).select("brand", "title").distinct().collect()}
    assert {b for b, t in titles if t == "kept"} >= synced and all(t == "kept" for b, t in titles if b in synced)
