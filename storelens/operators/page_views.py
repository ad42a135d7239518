"""Page views of counted sessions: the page on which a session ends, and how product pages lead to the checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.expressions import blank_to, path_key
from storelens.operators.sessions import latest_by_key

SESSION = ["session_id", "brand"]
CART, CHECKOUT = "/cart", "/checkout"


def session_exit_pages(counted: DataFrame, views: DataFrame) -> DataFrame:
    """Sessions per brand, local day and exit page: the page of the latest view, then of the greatest view id.

    Views are reduced to one for each session before they meet the sessions. A session without views, or whose last page is blank, has no exit page.
    """
    last = latest_by_key(views.select(*SESSION, "viewed_at", "view_id", "page_path"), SESSION, ["viewed_at", "view_id"])
    exits = counted.select(*SESSION, "date").join(last.select(*SESSION, "page_path"), SESSION, "left")
    return exits.groupBy("brand", "date", blank_to("page_path").alias("exit_page_path")).agg(F.count(F.lit(1)).alias("sessions"))


def attach_view_products(views: DataFrame, chosen: DataFrame) -> DataFrame:
    """Add each view's ``path_key``, and the ``product_id`` of product pages."""
    products = chosen.where(F.col("product_id") != F.lit("")).select("brand", "path_key", "product_id")
    return views.withColumn("path_key", path_key("page_path")).join(products, ["brand", "path_key"], "left")


def product_funnel_daily(counted: DataFrame, views: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per product and day: sessions that viewed it, then went to the cart, then to the checkout.

    Each step must come at or after the one before. The day is that of the session's start.
    """
    known = attach_view_products(views, chosen)

    def times(page: str) -> F.Column:
        return F.collect_set(F.when(F.col("path_key") == page, F.col("viewed_at")))

    steps = known.where(F.col("product_id").isNotNull() | F.col("path_key").isin(CART, CHECKOUT)).groupBy(*SESSION).agg(
        times(CART).alias("carts"), times(CHECKOUT).alias("checkouts"),
        F.collect_set(F.when(F.col("product_id").isNotNull(), F.struct("product_id", "viewed_at"))).alias("viewed"))
    viewed = counted.select(*SESSION, "date").join(steps.where(F.size("viewed") > 0), SESSION)
    seen = viewed.select("session_id", "brand", "date", "carts", "checkouts", F.explode("viewed").alias("v"))
    # A session with several views of a product counts from the first one.
    first = seen.groupBy("session_id", "brand", "date", F.col("v.product_id").alias("product_id")).agg(
        F.min("v.viewed_at").alias("viewed_at"), F.first("carts").alias("carts"), F.first("checkouts").alias("checkouts"))
    carted = first.withColumn("cart_at", F.array_min(F.filter("carts", lambda t: t >= F.col("viewed_at"))))
    return carted.groupBy("brand", "date", "product_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("cart_at").alias("cart_sessions"),
        F.count_if(F.exists("checkouts", lambda t: t >= F.col("cart_at"))).alias("checkout_sessions"))
