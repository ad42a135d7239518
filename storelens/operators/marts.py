"""The three daily marts over the session snapshot: by page and product type, by path, by campaign.

Text keys are compared ignoring letter case and each group shows its binary-smallest spelling. With a
``collation``, its rules decide instead: 'UNICODE_CI_AI' ignores letter case and accents. Conversion gives every path or
campaign row of a product all of that product's distinct orders of the day, so it can exceed 100.

The snapshot must hold the product id and type of each row (``sessions_daily(..., with_type=True)``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.expressions import rate


def text_key(col: str, collation: str | None = None) -> Column:
    """What two texts must have in common to count as the same key."""
    return F.collate(F.col(col), collation) if collation else F.lower(F.col(col))


def _groups(df: DataFrame, fixed: list, text: list, collation: str | None, *more: Column) -> DataFrame:
    """Group on ``fixed`` exactly and on the keys of ``text``, keeping the smallest spelling of each text."""
    keyed = df.select("*", *[text_key(c, collation).alias(f"_k_{c}") for c in text])
    return keyed.groupBy(*fixed, *[f"_k_{c}" for c in text]).agg(
        *[F.min(c).alias(c) for c in text],
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("sessions_with_cart_additions").cast("long").alias("sessions_with_cart_additions"),
        *more,
    ).drop(*[f"_k_{c}" for c in text])


def _with_orders(df: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.select("brand", "date", "product_id", F.col("orders").alias("_orders"))
    return df.join(o, ["brand", "date", "product_id"], "left").withColumn(
        "_orders", F.coalesce("_orders", F.lit(0))
    )


def type_daily(snapshot: DataFrame, collation: str | None = None) -> DataFrame:
    """Sessions, cart sessions and cart ratio per page type and product type."""
    typed = snapshot.withColumn("product_type", F.coalesce("product_type", F.lit("Unknown")))
    g = _groups(typed, ["brand", "date"], ["landing_page_type", "product_type"], collation)
    return g.select(
        "brand", "date", "landing_page_type", "product_type", "sessions", "sessions_with_cart_additions",
        rate("sessions_with_cart_additions", "sessions").alias("add_to_cart_rate"),
    )


def path_daily(snapshot: DataFrame, orders: DataFrame, collation: str | None = None) -> DataFrame:
    """Sessions, cart ratio and percentage and conversion per raw path and product."""
    g = _groups(snapshot, ["brand", "date", "product_id"], ["landing_page_path"], collation)
    return _with_orders(g, orders).select(
        "brand", "date", "landing_page_path", "product_id", "sessions", "sessions_with_cart_additions",
        rate("sessions_with_cart_additions", "sessions").alias("add_to_cart_rate"),
        rate("sessions_with_cart_additions", "sessions", 100).alias("add_to_cart_rate_pct"),
        rate("_orders", "sessions", 100).alias("conversion_rate_pct"),
    )


CAMPAIGN_KEYS = ["landing_page_path", "utm_campaign", "product_id", "referrer_name"]


def _campaigns(snapshot: DataFrame, orders: DataFrame, collation: str | None) -> DataFrame:
    return _with_orders(_groups(snapshot.where(F.col("utm_campaign").isNotNull()), ["brand", "date"], CAMPAIGN_KEYS, collation), orders)


def _campaign_rates() -> list[Column]:
    return ["sessions", "sessions_with_cart_additions", rate("sessions_with_cart_additions", "sessions", 100).alias("add_to_cart_rate_pct"),
            rate("_orders", "sessions", 100).alias("conversion_rate_pct")]


def campaign_daily(snapshot: DataFrame, orders: DataFrame, collation: str | None = None) -> DataFrame:
    """Sessions, cart percentage and conversion per path, campaign, product and referrer."""
    return _campaigns(snapshot, orders, collation).select("brand", "date", *CAMPAIGN_KEYS, *_campaign_rates())


def campaign_weekly(snapshot: DataFrame, orders: DataFrame, collation: str | None = None) -> DataFrame:
    """The daily campaign rows summed over Monday-to-Sunday weeks, with rates from the sums."""
    weeks = _campaigns(snapshot, orders, collation).withColumn("week", F.next_day(F.date_sub("date", 7), "Mon"))
    g = _groups(weeks, ["brand", "week"], CAMPAIGN_KEYS, collation, F.sum("_orders").alias("_orders"))
    return g.select("brand", "week", *CAMPAIGN_KEYS, *_campaign_rates())


def campaign_sales_daily(snapshot: DataFrame, products: DataFrame, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Orders and sales credited to campaigns in shares that add up to the totals of ``products`` (daily product performance).

    A product's orders and sales of a day are split over the campaigns by the sessions that each brought
    to it. Without such sessions they go to the row without campaign.
    """
    keys = ["brand", "date", "product_id"]
    brought = snapshot.groupBy(*keys, text_key("utm_campaign", collation).alias("_k")).agg(
        F.min("utm_campaign").alias("utm_campaign"), F.sum("sessions").alias("sessions"))
    totals = brought.groupBy(*keys).agg(F.sum("sessions").alias("_all"))
    shares = products.select(*keys, "orders", "total_sales").join(totals, keys, "left").join(brought, keys, "left")
    share = F.coalesce(F.col("sessions") / F.col("_all"), F.lit(1.0))
    credited = shares.select("brand", "date", "_k", "utm_campaign", F.lit(0).cast("long").alias("sessions"),
                             (F.col("orders") * share).alias("orders"), (F.col("total_sales").cast("double") * share).alias("sales"))
    visits = brought.select("brand", "date", "_k", "utm_campaign", "sessions", F.lit(0.0).alias("orders"), F.lit(0.0).alias("sales"))
    return visits.unionByName(credited).groupBy("brand", "date", "_k").agg(
        F.min("utm_campaign").alias("utm_campaign"), F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"), F.sum("sales").alias("sales")).drop("_k")
