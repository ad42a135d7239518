"""Declared schemas of the raw inputs and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight landing dimensions every traffic table is keyed on, in report order.
DIMENSIONS = [
    "landing_page_type",
    "landing_page_path",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "utm_term",
    "referrer_name",
]

# The two additive traffic measures.
MEASURES = ["sessions", "sessions_with_cart_additions"]

RATE = T.DecimalType(18, 4)
MONEY = T.DecimalType(18, 2)


def make_schema(*fields: tuple) -> T.StructType:
    """A StructType from (name, type, nullable) triples."""
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


BRAND_REGISTRY = make_schema(
    ("brand_index", T.IntegerType(), False),
    ("brand_tag", T.StringType(), True),
    ("brand_name", T.StringType(), True),
    ("shop_name", T.StringType(), True),
    ("api_version", T.StringType(), True),
    ("access_token", T.StringType(), True),
    ("db_database", T.StringType(), True),
    ("registered_at", T.TimestampType(), False),
)

WEB_SESSIONS = make_schema(
    ("session_id", T.LongType(), False),
    ("brand", T.StringType(), False),
    ("started_at", T.TimestampType(), False),
    ("received_at", T.TimestampType(), False),
    *[(d, T.StringType(), True) for d in DIMENSIONS],
    ("human_or_bot_session", T.StringType(), True),
    ("added_to_cart", T.BooleanType(), True),
)

PAGE_VIEWS = make_schema(
    ("view_id", T.LongType(), False),
    ("session_id", T.LongType(), False),
    ("brand", T.StringType(), False),
    ("viewed_at", T.TimestampType(), False),
    ("page_path", T.StringType(), True),
)

ORDER_LINES = make_schema(
    ("line_id", T.LongType(), False),
    ("brand", T.StringType(), False),
    ("order_id", T.StringType(), True),
    ("created_dt", T.DateType(), True),
    ("created_hr", T.IntegerType(), True),
    ("product_id", T.StringType(), True),
    ("line_item", T.StringType(), True),
    ("line_item_quantity", T.IntegerType(), True),
    ("line_item_price", T.DecimalType(12, 2), True),
    ("line_item_total_discount", T.DecimalType(12, 2), True),
    ("exported_at", T.TimestampType(), False),
)

CATALOG_PAGES = make_schema(
    ("fetch_id", T.LongType(), False),
    ("brand", T.StringType(), False),
    ("sync_id", T.LongType(), False),
    ("fetched_at", T.TimestampType(), False),
    ("page", T.IntegerType(), False),
    ("http_status", T.IntegerType(), False),
    ("link", T.StringType(), True),
    ("body", T.StringType(), True),
)

LANDING_MAPPING = make_schema(
    ("mapping_id", T.LongType(), False),
    ("brand", T.StringType(), False),
    ("landing_page_path", T.StringType(), False),
    ("product_id", T.StringType(), True),
    ("status", T.StringType(), True),
    ("title", T.StringType(), True),
    ("product_type", T.StringType(), True),
    ("last_synced_at", T.TimestampType(), True),
)

REPORT_PAGES = make_schema(
    ("fetch_id", T.LongType(), False),
    ("run_id", T.LongType(), False),
    ("brand", T.StringType(), False),
    ("report_date", T.DateType(), False),
    ("report", T.StringType(), False),
    ("page_offset", T.IntegerType(), False),
    ("attempt", T.IntegerType(), False),
    ("fetched_at", T.TimestampType(), False),
    ("http_status", T.IntegerType(), False),
    ("body", T.StringType(), True),
)

INPUTS = {
    "brand_registry": BRAND_REGISTRY,
    "web_sessions": WEB_SESSIONS,
    "page_views": PAGE_VIEWS,
    "order_lines": ORDER_LINES,
    "catalog_pages": CATALOG_PAGES,
    "landing_mapping": LANDING_MAPPING,
    "report_pages": REPORT_PAGES,
}

# Stored landing-path mapping (current shape).
PRODUCT_MAPPING = make_schema(
    ("brand", T.StringType(), False),
    ("landing_page_path", T.StringType(), False),
    ("product_id", T.StringType(), True),
    ("status", T.StringType(), True),
    ("title", T.StringType(), True),
    ("product_type", T.StringType(), True),
    ("last_synced_at", T.TimestampType(), True),
)

_DIMS = [(d, T.StringType(), True) for d in DIMENSIONS]
_MEAS = [(m, T.LongType(), False) for m in MEASURES]

SESSIONS_DAILY = make_schema(
    ("brand", T.StringType(), False),
    ("date", T.DateType(), False),
    *_DIMS,
    ("product_id", T.StringType(), True),
    ("product_title", T.StringType(), True),
    *_MEAS,
)

SESSIONS_HOURLY = make_schema(
    ("brand", T.StringType(), False),
    ("date", T.DateType(), False),
    ("hour", T.IntegerType(), False),
    *_DIMS,
    ("product_id", T.StringType(), True),
    ("product_title", T.StringType(), True),
    *_MEAS,
)

TYPE_DAILY = make_schema(
    ("brand", T.StringType(), False),
    ("date", T.DateType(), False),
    ("landing_page_type", T.StringType(), False),
    ("product_type", T.StringType(), False),
    *_MEAS,
    ("add_to_cart_rate", RATE, False),
)

PATH_DAILY = make_schema(
    ("brand", T.StringType(), False),
    ("date", T.DateType(), False),
    ("landing_page_path", T.StringType(), False),
    ("product_id", T.StringType(), True),
    *_MEAS,
    ("add_to_cart_rate", RATE, False),
    ("add_to_cart_rate_pct", RATE, False),
    ("conversion_rate_pct", RATE, False),
)

CAMPAIGN_DAILY = make_schema(
    ("brand", T.StringType(), False),
    ("date", T.DateType(), False),
    ("landing_page_path", T.StringType(), False),
    ("utm_campaign", T.StringType(), False),
    ("product_id", T.StringType(), True),
    ("referrer_name", T.StringType(), True),
    *_MEAS,
    ("add_to_cart_rate_pct", RATE, False),
    ("conversion_rate_pct", RATE, False),
)

HOURLY_SUMMARY = make_schema(
    ("brand", T.StringType(), False),
    ("date", T.DateType(), False),
    ("hour", T.IntegerType(), False),
    ("number_of_sessions", T.LongType(), False),
    ("number_of_atc_sessions", T.LongType(), False),
    ("adjusted_number_of_sessions", T.LongType(), True),
)

PRODUCT_HOURLY = make_schema(
    ("brand", T.StringType(), False),
    ("date", T.DateType(), False),
    ("hour", T.IntegerType(), False),
    ("product_id", T.StringType(), False),
    ("product_title", T.StringType(), False),
    *_MEAS,
    ("orders", T.LongType(), False),
    ("units_sold", T.LongType(), False),
    ("total_sales", MONEY, False),
    ("add_to_cart_rate", RATE, False),
    ("cvr", RATE, False),
)

# Tables the jobs store, partitioned by (brand, date).
STORED = {
    "sessions_daily": SESSIONS_DAILY,
    "sessions_hourly": SESSIONS_HOURLY,
    "type_daily": TYPE_DAILY,
    "path_daily": PATH_DAILY,
    "campaign_daily": CAMPAIGN_DAILY,
    "hourly_summary": HOURLY_SUMMARY,
    "product_hourly": PRODUCT_HOURLY,
}

# Columns that a stored table holds besides; readers get them on request. The product type of each
# snapshot row lets the marts, and corrections of the attribution, do without another look at the mapping.
HIDDEN = {"sessions_daily": [T.StructField("product_type", T.StringType())]}


def conform(df, schema: T.StructType):
    """Select ``schema``'s columns from ``df`` in order, cast to the declared types.

    Missing columns are added as NULL (older table shapes).
    """
    from pyspark.sql import functions as F

    cols = []
    have = set(df.columns)
    for f in schema.fields:
        c = F.col(f.name) if f.name in have else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)
