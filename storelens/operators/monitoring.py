"""Feed and data-quality monitors, and brand-level KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.expressions import local_date, local_micros, path_key, rate
from storelens.operators.brands import brand_day_grid, keep_brands
from storelens.operators.sessions import COUNTED_CLASSES, countable
from storelens.session import DEFAULT_TZ


def repeated_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions delivered more than once, with the number of records and the arrival window."""
    return (
        sessions.groupBy("session_id")
        .agg(
            F.min("brand").alias("brand"),
            F.count(F.lit(1)).alias("records"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("records") > 1)
    )


# Arrival lag buckets: name and lower bound in seconds (each bucket includes its lower bound).
LAG_BUCKETS = [
    ("under_15m", 0),
    ("15m_to_2h", 15 * 60),
    ("2h_to_1d", 2 * 3600),
    ("1d_to_3d", 86400),
    ("over_3d", 3 * 86400),
]


def arrival_lag_profile(sessions: DataFrame) -> DataFrame:
    """Share of session records per brand by how late they arrived after they started."""
    lag = (F.unix_micros("received_at") - F.unix_micros("started_at")).cast("double") / F.lit(1e6)
    bucket = F.lit(LAG_BUCKETS[0][0])
    for name, lower in LAG_BUCKETS[1:]:
        bucket = F.when(lag >= lower, F.lit(name)).otherwise(bucket)
    counts = sessions.groupBy("brand", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("brand").agg(F.sum("records").alias("_total"))
    return counts.join(totals, "brand").select(
        "brand", "bucket", "records", (F.col("records") / F.col("_total")).cast("double").alias("share")
    )


def traffic_class_daily(sessions: DataFrame, brands: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct sessions per brand, day and traffic class as delivered, flagging the counted classes."""
    s = keep_brands(sessions, brands)
    return (
        s.groupBy("brand", local_date("started_at", tz).alias("date"), "human_or_bot_session")
        .agg(F.count_distinct("session_id").alias("sessions"))
        .withColumn("counted", F.coalesce(F.col("human_or_bot_session").isin(*COUNTED_CLASSES), F.lit(False)))
    )


def approx_distinct_sessions_daily(sessions: DataFrame, brands: DataFrame, tz: str = DEFAULT_TZ,
                                   rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sessions per brand and day; copies hash alike and never add."""
    s = keep_brands(sessions.where(F.col("human_or_bot_session").isin(*COUNTED_CLASSES)), brands)
    return s.groupBy("brand", local_date("started_at", tz).alias("date")).agg(
        F.approx_count_distinct("session_id", rsd).cast("double").alias("approx_sessions")
    )


def unmapped_landing_paths(snapshot: DataFrame) -> DataFrame:
    """Product paths with traffic but no mapping match, by lost sessions."""
    s = snapshot.where(F.lower("landing_page_path").startswith("/products/") & F.col("product_id").isNull())
    return s.groupBy("brand", path_key("landing_page_path").alias("path_key")).agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.count_distinct("date").alias("days"),
        F.count_distinct("landing_page_path").alias("spellings"),
    )


def orders_without_sessions(daily_orders: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Products that sold on a day without any attributed snapshot session that day."""
    seen = snapshot.where(F.col("product_id").isNotNull()).select("brand", "date", "product_id")
    return (
        daily_orders.where((F.col("orders") > 0) & (F.col("product_id") != F.lit("")))
        .join(seen, ["brand", "date", "product_id"], "left_anti")
        .select("brand", "date", "product_id", "orders")
    )


def summary_vs_snapshot_gap(summary: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per brand-day, hourly-summary sessions against path-attributed snapshot sessions."""
    s = summary.groupBy("brand", "date").agg(F.sum("number_of_sessions").cast("long").alias("summary_sessions"))
    d = snapshot.groupBy("brand", "date").agg(F.sum("sessions").cast("long").alias("snapshot_sessions"))
    j = s.join(d, ["brand", "date"], "left").withColumn(
        "snapshot_sessions", F.coalesce("snapshot_sessions", F.lit(0)).cast("long")
    )
    return j.select("brand", "date", "summary_sessions", "snapshot_sessions",
                    (F.col("summary_sessions") - F.col("snapshot_sessions")).alias("gap"))


def days_to_recompute(sessions: DataFrame, lines: DataFrame, brands: DataFrame, cutoff,
                      tz: str = DEFAULT_TZ) -> DataFrame:
    """Brand-days touched by session records or order lines that arrived after ``cutoff``."""
    s = (
        keep_brands(sessions.where(F.col("received_at") > F.lit(cutoff)), brands)
        .groupBy("brand", local_date("started_at", tz).alias("date"))
        .agg(F.count_distinct("session_id").alias("late_sessions"))
    )
    o = (
        keep_brands(lines.where((F.col("exported_at") > F.lit(cutoff)) & F.col("created_dt").isNotNull()), brands)
        .groupBy("brand", F.col("created_dt").alias("date"))
        .agg(F.count(F.lit(1)).alias("late_lines"))
    )
    return s.join(o, ["brand", "date"], "full_outer").select(
        "brand", "date",
        F.coalesce("late_sessions", F.lit(0)).cast("long").alias("late_sessions"),
        F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"),
    )


def traffic_hour_profile(summary: DataFrame) -> DataFrame:
    """Mean and peak sessions per brand and local hour over the dense hourly summary."""
    return summary.groupBy("brand", "hour").agg(
        F.avg("number_of_sessions").cast("double").alias("avg_sessions"),
        F.avg("number_of_atc_sessions").cast("double").alias("avg_atc_sessions"),
        F.max("number_of_sessions").cast("long").alias("peak_sessions"),
    )


def brand_daily_kpis(summary: DataFrame, sales: DataFrame) -> DataFrame:
    """Per brand and day: sessions, cart sessions, orders, units, net sales and the two rates."""
    t = summary.groupBy("brand", "date").agg(
        F.sum("number_of_sessions").cast("long").alias("sessions"),
        F.sum("number_of_atc_sessions").cast("long").alias("cart_sessions"),
    )
    j = t.join(sales, ["brand", "date"], "left")
    orders = F.coalesce("orders", F.lit(0)).cast("long")
    return j.select(
        "brand", "date", "sessions", "cart_sessions",
        orders.alias("orders"),
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce("net_sales", F.lit(0)).cast("decimal(18,2)").alias("net_sales"),
        rate("cart_sessions", "sessions", 100).alias("add_to_cart_pct"),
        rate(orders, "sessions", 100).alias("conversion_pct"),
    )


def order_arrival_lag_profile(lines: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Share of order lines per brand by how late they were exported after their local order hour began.

    The order hour is a local (day, hour); its start is turned into an instant
    with the report zone, so the lag is exported_at minus that instant. Lines
    without a day or a valid hour are left out (they are quarantined elsewhere).
    """
    placed = lines.where(F.col("created_dt").isNotNull() & F.col("created_hr").between(0, 23))
    local_start = F.make_timestamp_ntz(
        F.year("created_dt"), F.month("created_dt"), F.dayofmonth("created_dt"), F.col("created_hr"),
        F.lit(0), F.lit(0),
    )
    # Wall time in the report zone -> wall time in UTC; for a zone-less timestamp,
    # unix_timestamp reads that wall time as UTC, which is the instant itself.
    start_utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), local_start)
    lag = (F.unix_timestamp("exported_at") - F.unix_timestamp(start_utc)).cast("double")
    bucket = F.lit(LAG_BUCKETS[0][0])
    for name, lower in LAG_BUCKETS[1:]:
        bucket = F.when(lag >= lower, F.lit(name)).otherwise(bucket)
    counts = placed.groupBy("brand", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("lines"))
    totals = counts.groupBy("brand").agg(F.sum("lines").alias("_total"))
    return counts.join(totals, "brand").select(
        "brand", "bucket", "lines", (F.col("lines") / F.col("_total")).cast("double").alias("share")
    )


def brand_hourly_kpis(summary: DataFrame, lines: DataFrame) -> DataFrame:
    """Per brand, local day and hour (24 dense rows): sessions, cart sessions, orders, units, net sales, rates.

    Orders are the distinct order ids of lines placed in that local hour, whatever the product.
    """
    from storelens.functions.expressions import net_amount, units

    placed = lines.where(F.col("order_id").isNotNull() & F.col("created_dt").isNotNull()
                         & F.col("created_hr").between(0, 23))
    sales = placed.groupBy("brand", F.col("created_dt").alias("date"), F.col("created_hr").alias("hour")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(units("line_item_quantity")).cast("long").alias("units_sold"),
        F.round(F.sum(net_amount("line_item_price", "line_item_quantity", "line_item_total_discount")), 2)
        .cast("decimal(18,2)").alias("net_sales"),
    )
    j = summary.join(sales, ["brand", "date", "hour"], "left")
    orders = F.coalesce("orders", F.lit(0)).cast("long")
    return j.select(
        "brand", "date", "hour",
        F.col("number_of_sessions").alias("sessions"),
        F.col("number_of_atc_sessions").alias("cart_sessions"),
        orders.alias("orders"),
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce("net_sales", F.lit(0)).cast("decimal(18,2)").alias("net_sales"),
        rate("number_of_atc_sessions", "number_of_sessions", 100).alias("add_to_cart_pct"),
        rate(orders, "number_of_sessions", 100).alias("conversion_pct"),
    )


def traffic_outages(summary: DataFrame) -> DataFrame:
    """Unbroken runs of hours without a session, per brand, with the sessions usual at these hours of the day.

    Hours follow one another across midnight. Within a run, the hour's number less its rank among the empty hours stays the same.
    """
    usual = traffic_hour_profile(summary).select("brand", "hour", "avg_sessions")
    number = F.unix_date("date") * 24 + F.col("hour")
    empty = summary.where(F.col("number_of_sessions") == 0).withColumn("_n", number)
    run = F.col("_n") - F.row_number().over(Window.partitionBy("brand").orderBy("_n"))
    at = F.struct("date", "hour")
    return (
        empty.withColumn("_run", run).join(usual, ["brand", "hour"]).groupBy("brand", "_run")
        .agg(F.min(at).alias("s"), F.max(at).alias("e"), F.count(F.lit(1)).alias("hours"), F.sum("avg_sessions").alias("expected_sessions"))
        .select("brand", F.col("s.date").alias("start_date"), F.col("s.hour").alias("start_hour"),
                F.col("e.date").alias("end_date"), F.col("e.hour").alias("end_hour"), "hours", "expected_sessions")
    )


def published_vs_final_daily(sessions: DataFrame, lines: DataFrame, brands: DataFrame, start: str, end: str,
                             tz: str = DEFAULT_TZ, last_run_hour: int = 23) -> DataFrame:
    """Sessions and orders that each day's last scheduled refresh could see, against the final numbers.

    The refresh of a day that runs at ``last_run_hour`` local time sees records that started before that moment and have
    arrived by then. One pass over the sessions finds when each was first visible; the same goes for the orders.
    """
    cutoff = (F.unix_date("date") * 24 + last_run_hour) * F.lit(3_600_000_000)
    visible = F.min(F.greatest(F.col("started_at") + F.expr("INTERVAL 0.000001 SECOND"), F.col("received_at")))
    first = countable(sessions, brands).repartition("session_id").groupBy("session_id").agg(
        F.min(F.struct("received_at", "brand", "started_at")).alias("_r"), visible.alias("_seen"))
    counted = first.select(F.col("_r.brand").alias("brand"), local_date("_r.started_at", tz).alias("date"), local_micros("_seen", tz).alias("_seen"))
    by_day = counted.groupBy("brand", "date").agg(
        F.count_if(F.col("_seen") <= cutoff).alias("published_sessions"), F.count(F.lit(1)).alias("final_sessions"))
    placed = lines.where(F.col("order_id").isNotNull() & F.col("created_dt").isNotNull())
    orders = placed.groupBy("brand", F.col("created_dt").alias("date"), "order_id").agg(F.min("exported_at").alias("_seen"))
    sold = orders.groupBy("brand", "date").agg(
        F.count_if(local_micros("_seen", tz) <= cutoff).alias("published_orders"), F.count(F.lit(1)).alias("final_orders"))
    return brand_day_grid(brands, start, end).join(by_day, ["brand", "date"], "left").join(sold, ["brand", "date"], "left").select(
        "brand", "date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                           for c in ("published_sessions", "final_sessions", "published_orders", "final_orders")])


def product_hourly_vs_report(traffic: DataFrame, reported: DataFrame, runs: DataFrame, grid: DataFrame) -> DataFrame:
    """Per brand-day, product traffic counted from sessions against product traffic taken from hourly report pages.

    ``runs`` has the brand-days whose report arrived completely; for the others the report's columns are null.
    """
    keys = ["brand", "date", "hour", "product_id"]
    theirs = reported.select(*keys, F.col("sessions").alias("_s"), F.col("sessions_with_cart_additions").alias("_c"))
    ours, there = F.coalesce("sessions", F.lit(0)) > 0, F.coalesce("_s", F.lit(0)) > 0
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    days = traffic.join(theirs, keys, "full_outer").groupBy("brand", "date").agg(
        total("sessions").alias("sessions"), total("sessions_with_cart_additions").alias("cart_sessions"),
        total("_s").alias("report_sessions"), total("_c").alias("report_cart_sessions"),
        F.count_if(ours & ~there).alias("missing_in_report"), F.count_if(there & ~ours).alias("extra_in_report"))
    joined = grid.join(days, ["brand", "date"], "left").join(
        runs.select("brand", "date", F.lit(True).alias("_has")), ["brand", "date"], "left").na.fill(0)
    has = F.coalesce("_has", F.lit(False))
    told = {c: F.when(has, F.col(c)) for c in ("report_sessions", "report_cart_sessions", "missing_in_report", "extra_in_report")}
    return joined.select("brand", "date", has.alias("has_report"), "sessions", "cart_sessions", told["report_sessions"].alias("report_sessions"),
                         told["report_cart_sessions"].alias("report_cart_sessions"),
                         F.when(has, F.col("sessions") - F.col("report_sessions")).alias("session_gap"),
                         told["missing_in_report"].alias("missing_in_report"), told["extra_in_report"].alias("extra_in_report"))
