"""Order lines: daily distinct orders, hourly sales and the quarantine of unplaceable lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.expressions import net_amount, units


def placeable() -> F.Column:
    """A line can be placed in a local day and hour."""
    return F.col("created_dt").isNotNull() & F.col("created_hr").isNotNull() & F.col("created_hr").between(0, 23)


def order_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines without a local day ('missing_day') or with a NULL or out-of-range hour ('bad_hour')."""
    reason = F.when(F.col("created_dt").isNull(), F.lit("missing_day")).when(
        F.col("created_hr").isNull() | ~F.col("created_hr").between(0, 23), F.lit("bad_hour")
    )
    return lines.select("line_id", "brand", reason.alias("reason")).where(F.col("reason").isNotNull())


def daily_product_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders per brand, local order day and product ('' is a product of its own)."""
    return (
        lines.where(F.col("created_dt").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("brand", F.col("created_dt").alias("date"), "product_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def approx_daily_product_orders(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As daily_product_orders, with a HyperLogLog++ estimate in place of the exact distinct count."""
    return (
        lines.where(F.col("created_dt").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("brand", F.col("created_dt").alias("date"), "product_id")
        .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"))
    )


def sold_lines(lines: DataFrame) -> DataFrame:
    """Lines that count as sales of a product hour: an order, a product, a day and an hour 0..23."""
    return lines.where(
        F.col("order_id").isNotNull()
        & F.col("product_id").isNotNull()
        & (F.col("product_id") != F.lit(""))
        & placeable()
    )


def hourly_product_sales(lines: DataFrame) -> DataFrame:
    """Distinct orders, units, net sales and line title per brand, order day, hour and product."""
    return (
        sold_lines(lines)
        .groupBy("brand", F.col("created_dt").alias("date"), F.col("created_hr").alias("hour"), "product_id")
        .agg(
            F.max("line_item").alias("product_title"),
            F.count_distinct("order_id").alias("orders"),
            F.sum(units("line_item_quantity")).cast("long").alias("units_sold"),
            F.round(F.sum(net_amount("line_item_price", "line_item_quantity", "line_item_total_discount")), 2)
            .cast("decimal(18,2)")
            .alias("total_sales"),
        )
    )


def daily_sales_totals(lines: DataFrame) -> DataFrame:
    """Per brand and order day, over lines with an order id: orders, units and net sales."""
    return (
        lines.where(F.col("order_id").isNotNull() & F.col("created_dt").isNotNull())
        .groupBy("brand", F.col("created_dt").alias("date"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum(units("line_item_quantity")).cast("long").alias("units_sold"),
            F.round(F.sum(net_amount("line_item_price", "line_item_quantity", "line_item_total_discount")), 2)
            .cast("decimal(18,2)")
            .alias("net_sales"),
        )
    )


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that an order holds together, and how much more often than by chance (``lift`` above 1).

    Each order is reduced to its distinct products before pairs are formed, so repeated lines change nothing.
    """
    named = lines.where((F.col("order_id") != F.lit("")) & (F.col("product_id") != F.lit("")))
    baskets = named.groupBy("brand", "order_id").agg(F.array_sort(F.collect_set("product_id")).alias("p"))
    held = baskets.select("brand", F.explode("p").alias("product")).groupBy("brand", "product").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.groupBy("brand").agg(F.count(F.lit(1)).alias("_all"))
    first = baskets.where(F.size("p") > 1).select("brand", "p", F.posexplode("p").alias("i", "product_a"))
    pairs = first.select("brand", "product_a", F.explode(F.slice("p", F.col("i") + 2, F.size("p"))).alias("product_b"))
    return (
        pairs.groupBy("brand", "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
        .join(held.select("brand", F.col("product").alias("product_a"), F.col("n").alias("orders_a")), ["brand", "product_a"])
        .join(held.select("brand", F.col("product").alias("product_b"), F.col("n").alias("orders_b")), ["brand", "product_b"])
        .join(total, "brand")
        .select("brand", "product_a", "product_b", "orders", "orders_a", "orders_b",
                (F.col("orders") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )
