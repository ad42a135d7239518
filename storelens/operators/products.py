"""Product rollups: hourly traffic and sales, the hourly product table and its daily and weekly sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.expressions import rate

KEYS = ["brand", "date", "hour", "product_id"]


def hourly_product_traffic(sessions_hourly: DataFrame) -> DataFrame:
    """Sessions, cart sessions and greatest title per attributed product hour."""
    return (
        sessions_hourly.where(F.col("product_id").isNotNull() & (F.col("product_id") != F.lit("")))
        .groupBy(*KEYS)
        .agg(
            F.max("product_title").alias("product_title"),
            F.sum("sessions").cast("long").alias("sessions"),
            F.sum("sessions_with_cart_additions").cast("long").alias("sessions_with_cart_additions"),
        )
    )


def product_hourly(traffic: DataFrame, sales: DataFrame) -> DataFrame:
    """Traffic and sales per product hour, keeping hours that have only one of them.

    One full outer join of two pre-aggregated sides on the product-hour key.
    """
    t = traffic.select(*KEYS, F.col("product_title").alias("_tt"), "sessions", "sessions_with_cart_additions")
    s = sales.select(*KEYS, F.col("product_title").alias("_st"), "orders", "units_sold", "total_sales")
    j = t.join(s, KEYS, "full_outer")
    sessions = F.coalesce("sessions", F.lit(0)).cast("long")
    atc = F.coalesce("sessions_with_cart_additions", F.lit(0)).cast("long")
    orders = F.coalesce("orders", F.lit(0)).cast("long")
    return j.select(
        *KEYS,
        F.coalesce("_tt", "_st", F.lit("Unknown")).alias("product_title"),
        sessions.alias("sessions"),
        atc.alias("sessions_with_cart_additions"),
        orders.alias("orders"),
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce("total_sales", F.lit(0)).cast("decimal(18,2)").alias("total_sales"),
        rate(atc, sessions, 100).alias("add_to_cart_rate"),
        rate(orders, sessions, 100).alias("cvr"),
    )


def active_product_hours(traffic: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct product hours seen in attributed traffic or in sold lines."""
    return traffic.select(*KEYS).unionByName(sales.select(*KEYS)).distinct()


def _rollup(hourly: DataFrame, keys: list) -> DataFrame:
    agg = hourly.groupBy(*keys).agg(
        F.max("product_title").alias("product_title"),
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("sessions_with_cart_additions").cast("long").alias("sessions_with_cart_additions"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.sum("total_sales").cast("decimal(18,2)").alias("total_sales"),
    )
    return agg.select(
        *keys, "product_title", "sessions", "sessions_with_cart_additions", "orders", "units_sold", "total_sales",
        rate("sessions_with_cart_additions", "sessions", 100).alias("add_to_cart_rate"),
        rate("orders", "sessions", 100).alias("cvr"),
    )


def product_daily_performance(hourly: DataFrame) -> DataFrame:
    """The hourly product table summed per local day, rates recomputed from the sums."""
    return _rollup(hourly, ["brand", "date", "product_id"])


def weekly_product_performance(daily: DataFrame) -> DataFrame:
    """Daily product performance summed over Monday-to-Sunday weeks."""
    # The first Monday after the day a week earlier is the Monday on or before the day.
    wk = daily.withColumn("week", F.next_day(F.date_sub(F.col("date"), 7), "Mon"))
    return _rollup(wk, ["brand", "week", "product_id"])


def top_products_daily(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products per brand and day by net sales (then sessions, then id)."""
    w = Window.partitionBy("brand", "date").orderBy(
        F.col("total_sales").desc(), F.col("sessions").desc(), F.col("product_id").asc()
    )
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("brand", "date", "rank", "product_id", "product_title", "total_sales", "orders", "sessions")
    )


def product_type_sales_daily(daily: DataFrame, types: DataFrame) -> DataFrame:
    """Daily traffic and sales per product type; types come from the latest mapping row of each product."""
    j = daily.join(types, ["brand", "product_id"], "left").withColumn(
        "product_type", F.coalesce("product_type", F.lit("Unknown"))
    )
    return j.groupBy("brand", "date", "product_type").agg(
        F.count_distinct("product_id").alias("products"),
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.sum("total_sales").cast("decimal(18,2)").alias("total_sales"),
    )


def hourly_product_traffic_from_sessions(counted: DataFrame, chosen: DataFrame) -> DataFrame:
    """As ``hourly_product_traffic`` over the hourly detail, computed straight from counted sessions.

    The product and its title depend only on the path key, so sessions are first
    reduced to (brand, date, hour, path key), far fewer groups than the eight
    dimensions, then attributed and rolled up per product.
    """
    from storelens.functions.expressions import path_key

    by_key = counted.groupBy("brand", "date", "hour", path_key("landing_page_path").alias("path_key")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("atc")).alias("sessions_with_cart_additions"),
    )
    products = chosen.where(F.col("product_id").isNotNull() & (F.col("product_id") != F.lit(""))).select(
        "brand", "path_key", "product_id", F.col("title").alias("product_title"))
    return (
        by_key.join(products, ["brand", "path_key"])
        .groupBy(*KEYS)
        .agg(
            F.max("product_title").alias("product_title"),
            F.sum("sessions").cast("long").alias("sessions"),
            F.sum("sessions_with_cart_additions").cast("long").alias("sessions_with_cart_additions"),
        )
    )
