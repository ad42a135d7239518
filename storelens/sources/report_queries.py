"""The fetch plan of the reporting API: which reports are missing, and the query that fetches each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.brands import brand_day_grid
from storelens.schemas import DIMENSIONS
from storelens.session import DEFAULT_TZ

#: By report: its dimensions, the order of its rows, and whether only sessions with a landing path count.
REPORTS = {
    "daily": (", ".join(DIMENSIONS), "sessions DESC", True),
    "hourly_detail": (", ".join(["hour_of_day", *DIMENSIONS]), "sessions DESC", True),
    "hourly_total": ("hour_of_day", "hour_of_day ASC", False),
}
PAGE_ROWS = 1000


def query_text(report: str, date: Column, today: dt.date, tz: str = DEFAULT_TZ) -> Column:
    """The text that fetches ``report`` for a local day; today is asked for by name, since it is not over."""
    dimensions, order, landed = REPORTS[report]
    day = F.date_format(date, "yyyy-MM-dd")
    span = F.when(date == F.lit(today), F.lit("DURING today")).otherwise(
        F.concat(F.lit("SINCE "), day, F.lit("T00:00:00 UNTIL "), day, F.lit("T23:59:59")))
    where = "landing_page_path IS NOT NULL AND " * landed + "human_or_bot_session IN ('human', 'bot')"
    return F.concat_ws(
        " ",
        F.lit(f"FROM sessions SHOW {dimensions}, sessions, sessions_with_cart_additions WHERE {where} GROUP BY {dimensions} WITH TIMEZONE '{tz}'"),
        span,
        F.lit(f"ORDER BY {order} LIMIT {PAGE_ROWS} VISUALIZE sessions, sessions_with_cart_additions TYPE list_with_dimension_values"))


def plan_report_fetches(audit: DataFrame, brands: DataFrame, start: str, end: str, today: dt.date, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row for each report of a brand-day that no fetch run brought in completely, with its runs so far and its query."""
    runs = audit.groupBy("brand", F.col("report_date").alias("date"), "report").agg(
        F.count(F.lit(1)).alias("runs"), F.bool_or("complete").alias("_complete"))
    wanted = brand_day_grid(brands, start, end).withColumn("report", F.explode(F.array(*map(F.lit, REPORTS))))
    text = F.lit(None).cast("string")
    for report in REPORTS:
        text = F.when(F.col("report") == report, query_text(report, F.col("date"), today, tz)).otherwise(text)
    return wanted.join(runs, ["brand", "date", "report"], "left").where(~F.coalesce("_complete", F.lit(False))).select(
        "brand", "date", "report", F.coalesce("runs", F.lit(0)).cast("long").alias("runs"), text.alias("query"))
