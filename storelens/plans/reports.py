"""Reports over a folder of input tables: each function takes (spark, tables_dir) and returns a DataFrame.

Parameters default to the traffic span the data covers (local days 2026-03-02
to 2026-04-30 in Asia/Kolkata); pass others as keywords.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import schemas
from storelens.operators import brands as B
from storelens.operators import mapping as M
from storelens.operators import marts
from storelens.operators import monitoring as Q
from storelens.operators import orders as O
from storelens.operators import products as P
from storelens.operators import page_views as V
from storelens.operators import sessions as S
from storelens.plans.model import StoreModel
from storelens.session import DEFAULT_TZ, scratch_dir
from storelens.sources import report_queries

SPAN_START = "2026-03-02"
SPAN_END = "2026-04-30"


def local_instant(text: str, tz: str = DEFAULT_TZ) -> dt.datetime:
    """A local wall-clock time 'YYYY-MM-DD HH:MM:SS' in ``tz`` as an aware UTC datetime."""
    naive = dt.datetime.fromisoformat(text)
    return naive.replace(tzinfo=ZoneInfo(tz)).astimezone(dt.timezone.utc)


# --- brands ----------------------------------------------------------------------------

def usable_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StoreModel(spark, tables_dir).usable_brands


def brand_day_grid(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return B.brand_day_grid(m.usable_brands, start, end)


def session_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return B.session_rejects(m.inputs.web_sessions, m.inputs.brand_registry)


def decrypt_credentials(spark: SparkSession, tables_dir: str, key: str = "registry-demo-key") -> DataFrame:
    """Decrypted tokens; the key travels as a one-row DataFrame, never as a literal in the plan."""
    m = StoreModel(spark, tables_dir)
    secret = spark.createDataFrame([(1, key)], "_one int, k string")
    reg = m.inputs.brand_registry.withColumn("_one", F.lit(1)).join(F.broadcast(secret), "_one")
    return B.decrypt_tokens(reg, F.col("k"))


# --- catalog and mapping ---------------------------------------------------------------

def decode_catalog_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StoreModel(spark, tables_dir).catalog_products


def upsert_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StoreModel(spark, tables_dir).mapping


def audit_catalog_syncs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StoreModel(spark, tables_dir).catalog_audit


def catalog_sync_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return M.catalog_sync_state(m.catalog_audit, m.usable_brands)


def stale_catalog_brands(spark: SparkSession, tables_dir: str, today: str = "2026-04-13") -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return M.stale_catalog_brands(m.usable_brands, m.catalog_audit, B.parse_day(today))


def mapping_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return M.mapping_changes(m.inputs.landing_mapping, m.mapping)


def catalog_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.catalog_renames(StoreModel(spark, tables_dir).mapping)


def mapping_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.mapping_fanout(StoreModel(spark, tables_dir).mapping)


def path_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    from storelens.functions.expressions import path_key

    m = StoreModel(spark, tables_dir)
    return (
        m.inputs.web_sessions.where(F.col("landing_page_path").isNotNull())
        .select("brand", "landing_page_path")
        .distinct()
        .withColumn("path_key", path_key("landing_page_path"))
    )


# --- sessions --------------------------------------------------------------------------

def sessions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StoreModel(spark, tables_dir).sessions_daily


def sessions_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StoreModel(spark, tables_dir).sessions_hourly


def sessions_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StoreModel(spark, tables_dir).sessions_by_hour


def hourly_summary(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    return StoreModel(spark, tables_dir).hourly_summary(start, end)


def top_sessions(spark: SparkSession, tables_dir: str, page_size: int = 1000, offset: int = 0) -> DataFrame:
    return S.top_sessions(StoreModel(spark, tables_dir).sessions_daily, page_size, offset)


def snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2026-04-10 14:00:00",
                   tz: str = DEFAULT_TZ) -> DataFrame:
    """The current-day snapshot as an hourly refresh sees it at ``as_of`` (local time)."""
    m = StoreModel(spark, tables_dir, tz)
    at = local_instant(as_of, tz)
    day = dt.datetime.fromisoformat(as_of).date()
    visible = m.inputs.web_sessions.where((F.col("started_at") < F.lit(at)) & (F.col("received_at") <= F.lit(at)))
    counted = S.counted_sessions(visible, m.usable_brands, tz, require_path=True).where(F.col("date") == F.lit(day))
    return S.sessions_daily(counted, m.chosen_mapping)


def traffic_class_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return Q.traffic_class_daily(m.inputs.web_sessions, m.usable_brands, m.tz)


def repeated_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_sessions(StoreModel(spark, tables_dir).inputs.web_sessions)


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.arrival_lag_profile(StoreModel(spark, tables_dir).inputs.web_sessions)


def approx_distinct_sessions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return Q.approx_distinct_sessions_daily(m.inputs.web_sessions, m.usable_brands, m.tz)


def unmapped_landing_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.unmapped_landing_paths(StoreModel(spark, tables_dir).sessions_daily)


def summary_vs_snapshot_gap(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                            end: str = SPAN_END) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return Q.summary_vs_snapshot_gap(m.hourly_summary(start, end), m.sessions_daily)


def traffic_hour_profile(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                         end: str = SPAN_END) -> DataFrame:
    return Q.traffic_hour_profile(StoreModel(spark, tables_dir).hourly_summary(start, end))


def days_to_recompute(spark: SparkSession, tables_dir: str, cutoff: str = "2026-04-20 00:00:00") -> DataFrame:
    m = StoreModel(spark, tables_dir)
    at = local_instant(cutoff, "UTC")
    return Q.days_to_recompute(m.inputs.web_sessions, m.inputs.order_lines, m.usable_brands, at, m.tz)


# --- orders ----------------------------------------------------------------------------

def daily_product_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StoreModel(spark, tables_dir).daily_product_orders


def approx_daily_product_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.approx_daily_product_orders(StoreModel(spark, tables_dir).usable_lines)


def hourly_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StoreModel(spark, tables_dir).hourly_product_sales


def order_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.order_line_rejects(StoreModel(spark, tables_dir).usable_lines)


def orders_without_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return Q.orders_without_sessions(m.daily_product_orders, m.sessions_daily)


def brand_daily_kpis(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return Q.brand_daily_kpis(m.hourly_summary(start, end), O.daily_sales_totals(m.usable_lines))


# --- marts and product rollups ---------------------------------------------------------

def type_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return marts.type_daily(m.snapshot)


def path_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return marts.path_daily(m.snapshot, m.daily_product_orders)


def campaign_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return marts.campaign_daily(m.snapshot, m.daily_product_orders)


def hourly_product_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StoreModel(spark, tables_dir).hourly_product_traffic


def product_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: traffic, orders, units, net sales, cart % and conversion per product hour."""
    return StoreModel(spark, tables_dir).product_hourly


def active_product_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return P.active_product_hours(m.hourly_product_traffic, m.hourly_product_sales)


def product_daily_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StoreModel(spark, tables_dir).product_daily


def weekly_product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.weekly_product_performance(StoreModel(spark, tables_dir).product_daily)


def top_products_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return P.top_products_daily(StoreModel(spark, tables_dir).product_daily, k)


def product_type_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return P.product_type_sales_daily(m.product_daily, M.product_types(m.mapping))


def conform_output(df: DataFrame, name: str) -> DataFrame:
    """Cast a stored table's rows to its declared schema."""
    return schemas.conform(df, schemas.STORED[name])


# --- landed report pages ---------------------------------------------------------------

def decode_report_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StoreModel(spark, tables_dir).decoded_reports


def audit_report_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return StoreModel(spark, tables_dir).report_audit


def report_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return S.report_facts(m.report_rows("daily"), m.chosen_mapping, with_hour=False)


def report_hourly_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return S.report_facts(m.report_rows("hourly_detail"), m.chosen_mapping, with_hour=True)


def report_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return S.report_summary(m.report_rows("hourly_total"), m.report_runs("hourly_total"))


def report_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows of every chosen report run, with the reason."""
    m = StoreModel(spark, tables_dir)
    cols = ["fetch_id", "row_index", "run_id", "brand", "date", "report", "reason"]
    parts = [m.report_rows(r).where(F.col("reason").isNotNull()).select(*cols)
             for r in ("daily", "hourly_detail", "hourly_total")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- live API sources, replayed from the landed responses --------------------------------

def fetch_report_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every report of every usable brand-day that has recorded responses, replaying them."""
    import json

    from storelens.sources import api

    api.register(spark)
    m = StoreModel(spark, tables_dir)
    pages = m.inputs.report_pages.join(m.usable_brands.select("brand"), "brand", "left_semi")
    recorded = scratch_dir(spark, "recorded-reports")
    api.record_reports(pages, recorded)
    wanted = pages.select("brand", F.date_format("report_date", "yyyy-MM-dd").alias("date"), "report").distinct()
    requests = [r.asDict() for r in wanted.collect()]
    return (
        spark.read.format("storelens_report_pages")
        .option("requests", json.dumps(requests))
        .option("transport", "storelens.sources.api:ReplayTransport")
        .option("recorded_reports", recorded)
        .load()
    )


def fetch_catalog_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch the catalog of every usable brand, replaying its latest recorded sync."""
    import json

    from storelens.sources import api

    api.register(spark)
    m = StoreModel(spark, tables_dir)
    requests = [r.asDict() for r in m.usable_brands.select("brand").collect()]
    return (
        spark.read.format("storelens_catalog_pages")
        .option("requests", json.dumps(requests))
        .option("transport", "storelens.sources.api:ReplayTransport")
        .option("catalog_pages", f"{tables_dir}/catalog_pages.parquet")
        .load()
    )


# --- added monitors ---------------------------------------------------------------------

def order_arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late order lines of usable brands arrive after their local order hour, per brand."""
    m = StoreModel(spark, tables_dir)
    return Q.order_arrival_lag_profile(m.usable_lines, m.tz)


def brand_hourly_kpis(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Hourly brand KPIs over the dense hourly summary and the order lines of each local hour."""
    m = StoreModel(spark, tables_dir)
    return Q.brand_hourly_kpis(m.hourly_summary(start, end), m.usable_lines)


# --- page views ---------------------------------------------------------------------------

def session_exit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return V.session_exit_pages(m.all_sessions, m.inputs.page_views)


def product_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return V.product_funnel_daily(m.all_sessions, m.inputs.page_views, m.chosen_mapping)


# --- campaigns, baskets and catalog history -------------------------------------------------

def campaign_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return marts.campaign_weekly(m.snapshot, m.daily_product_orders)


def campaign_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return marts.campaign_sales_daily(m.sessions_daily, m.product_daily)


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.bought_together(StoreModel(spark, tables_dir).usable_lines)


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return M.product_history(m.catalog_products, m.catalog_audit)


# --- feed monitors and the fetch plan --------------------------------------------------------

def plan_report_fetches(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END,
                        today: str = SPAN_END) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return report_queries.plan_report_fetches(m.report_audit, m.usable_brands, start, end, B.parse_day(today), m.tz)


def published_vs_final_daily(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    return Q.published_vs_final_daily(m.inputs.web_sessions, m.usable_lines, m.usable_brands, start, end, m.tz)


def traffic_outages(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    return Q.traffic_outages(StoreModel(spark, tables_dir).hourly_summary(start, end))


def product_hourly_vs_report(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    m = StoreModel(spark, tables_dir)
    reported = P.hourly_product_traffic(S.report_facts(m.report_rows("hourly_detail"), m.chosen_mapping, with_hour=True))
    return Q.product_hourly_vs_report(m.hourly_product_traffic, reported, m.report_runs("hourly_detail"), B.brand_day_grid(m.usable_brands, start, end))
