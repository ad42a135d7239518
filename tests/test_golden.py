"""A hand-worked brand-day: the three daily marts and the hourly product rollup."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storelens import schemas
from storelens.operators import mapping as M
from storelens.operators import marts
from storelens.operators import orders as O
from storelens.operators import products as P
from storelens.operators.sessions import attach_products

DAY = dt.date(2024, 1, 1)
DIMS = schemas.DIMENSIONS

# hour, page type, path, campaign, referrer, sessions, cart sessions (other dimensions NULL)
FACTS = [
    (10, "Product", "/products/mug", "spring", "web", 600, 20),
    (10, "Product", "/products/mug/", None, "web", 3, 1),
    (11, "Product", "/products/mug", None, None, 40, 3),
    (10, "Product", "/products/cap", "spring", None, 8, 0),
    (12, "Product", "/products/pen", None, "web", 0, 0),
    (10, "Unknown", "/", "launch", "mail", 5, 1),
]

# order, hour, product, title, quantity, price, discount
LINES = [
    ("A", 10, "1", "Mug L", 2, "10.00", "1.00"),
    ("A", 10, "1", "Mug S", 1, "8.00", None),
    ("B", 10, "1", "Mug L", -1, "10.00", "2.00"),
    ("C", 10, "2", "Cap", None, "5.00", "0.00"),
    ("D", 13, "1", None, 1, None, "0.50"),
    (None, 10, "1", "Mug L", 9, "10.00", "0.00"),
    ("E", 10, "", "Gift", 1, "1.00", "0.00"),
]


@pytest.fixture(scope="module")
def parts(spark):
    mapping = spark.createDataFrame(
        [("b", "/products/mug", "1", "active", "Mug", "Kitchen", None),
         ("b", "/products/cap", "2", "active", None, None, None),
         ("b", "/products/pen", "3", "active", "Pen", "Unknown", None)],
        schemas.PRODUCT_MAPPING,
    )
    chosen = M.choose_per_path_key(mapping)
    hourly = spark.createDataFrame(
        [("b", DAY, h, t, p, None, None, c, None, None, r, s, a) for h, t, p, c, r, s, a in FACTS],
        "brand string, date date, hour int, " + ", ".join(f"{d} string" for d in DIMS)
        + ", sessions long, sessions_with_cart_additions long",
    )
    detail = attach_products(hourly, chosen)
    snapshot = detail.groupBy("brand", "date", *DIMS).agg(
        F.sum("sessions").alias("sessions"), F.sum("sessions_with_cart_additions").alias("sessions_with_cart_additions"))
    lines = spark.createDataFrame(
        [("b", o, DAY, h, p, t, q, D(pr) if pr else None, D(d) if d else None) for o, h, p, t, q, pr, d in LINES],
        "brand string, order_id string, created_dt date, created_hr int, product_id string, line_item string, "
        "line_item_quantity int, line_item_price decimal(12,2), line_item_total_discount decimal(12,2)",
    )
    return chosen, detail, snapshot, lines


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def _typed(snapshot, chosen):
    """The snapshot with the product type of each row, which the marts start from."""
    return attach_products(snapshot.drop("product_id", "product_title"), chosen, True)


def test_type_daily(parts):
    chosen, _, snapshot, _ = parts
    got = _rows(marts.type_daily(_typed(snapshot, chosen)),
                ["landing_page_type", "product_type", "sessions", "sessions_with_cart_additions", "add_to_cart_rate"])
    assert got == sorted([
        ("Product", "Kitchen", 643, 24, D("0.0373")),
        ("Product", "Unknown", 8, 0, D("0.0000")),
        ("Unknown", "Unknown", 5, 1, D("0.2000")),
    ], key=str)


def test_path_daily(parts):
    chosen, _, snapshot, lines = parts
    got = _rows(marts.path_daily(_typed(snapshot, chosen), O.daily_product_orders(lines)),
                ["landing_page_path", "product_id", "sessions", "sessions_with_cart_additions", "add_to_cart_rate",
                 "add_to_cart_rate_pct", "conversion_rate_pct"])
    assert got == sorted([
        ("/products/mug", "1", 640, 23, D("0.0359"), D("3.5938"), D("0.4688")),
        ("/products/mug/", "1", 3, 1, D("0.3333"), D("33.3333"), D("100.0000")),
        ("/products/cap", "2", 8, 0, D("0.0000"), D("0.0000"), D("12.5000")),
        ("/products/pen", "3", 0, 0, D("0.0000"), D("0.0000"), D("0.0000")),
        ("/", None, 5, 1, D("0.2000"), D("20.0000"), D("0.0000")),
    ], key=str)


def test_campaign_daily(parts):
    chosen, _, snapshot, lines = parts
    got = _rows(marts.campaign_daily(_typed(snapshot, chosen), O.daily_product_orders(lines)),
                ["landing_page_path", "utm_campaign", "product_id", "referrer_name", "sessions",
                 "sessions_with_cart_additions", "add_to_cart_rate_pct", "conversion_rate_pct"])
    assert got == sorted([
        ("/products/mug", "spring", "1", "web", 600, 20, D("3.3333"), D("0.5000")),
        ("/products/cap", "spring", "2", None, 8, 0, D("0.0000"), D("12.5000")),
        ("/", "launch", None, "mail", 5, 1, D("20.0000"), D("0.0000")),
    ], key=str)


def test_product_hourly(parts):
    _, detail, _, lines = parts
    rollup = P.product_hourly(P.hourly_product_traffic(detail), O.hourly_product_sales(lines))
    got = _rows(rollup, ["hour", "product_id", "product_title", "sessions", "sessions_with_cart_additions", "orders",
                         "units_sold", "total_sales", "add_to_cart_rate", "cvr"])
    assert got == sorted([
        (10, "1", "Mug", 603, 21, 2, 3, D("25.00"), D("3.4826"), D("0.3317")),
        (10, "2", "Cap", 8, 0, 1, 0, D("0.00"), D("0.0000"), D("12.5000")),
        (11, "1", "Mug", 40, 3, 0, 0, D("0.00"), D("7.5000"), D("0.0000")),
        (12, "3", "Pen", 0, 0, 0, 0, D("0.00"), D("0.0000"), D("0.0000")),
        (13, "1", "Unknown", 0, 0, 1, 1, D("-0.50"), D("0.0000"), D("0.0000")),
    ], key=str)


def test_mapping_join_never_fans_out(spark):
    # Two stored spellings of one path key: the join must match exactly one row.
    mapping = spark.createDataFrame(
        [("b", "/products/mug", "1", None, "Mug", None, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)),
         ("b", "/products/mug/", "9", None, "Old", None, None)],
        schemas.PRODUCT_MAPPING,
    )
    facts = spark.createDataFrame([("b", "/Products/MUG")], "brand string, landing_page_path string")
    got = attach_products(facts, M.choose_per_path_key(mapping)).collect()
    assert [(r.product_id, r.product_title) for r in got] == [("1", "Mug")]


def test_upsert_keeps_renamed_paths(spark):
    current = spark.createDataFrame([], schemas.PRODUCT_MAPPING)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    products = spark.createDataFrame(
        [(1, 0, "b", 1, t0, 1, "a", "A", "active", ""),
         (2, 0, "b", 2, t0 + dt.timedelta(days=1), 1, "b", "A", "active", "Tea")],
        "fetch_id long, position int, brand string, sync_id long, fetched_at timestamp, product_id long, "
        "handle string, title string, status string, product_type string",
    )
    got = {r.landing_page_path: (r.product_id, r.product_type) for r in M.upsert_mapping(current, products).collect()}
    assert got == {"/products/a": ("1", None), "/products/b": ("1", "Tea")}
