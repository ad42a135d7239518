"""Campaign marts: accents and letter case, shares of orders and sales. The rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from storelens.operators import marts

DAY = dt.date(2026, 3, 2)
SNAPSHOT = ("brand string, date date, landing_page_type string, landing_page_path string, utm_campaign string, referrer_name string, "
            "product_id string, product_type string, sessions long, sessions_with_cart_additions long")


@pytest.fixture(scope="module")
def snapshot(spark):
    rows = [("Café", "a", 3), ("cafe", "a", 1), ("CAFÉ", "b", 2), ("ca fe", "a", 4), (None, "b", 6)]
    return spark.createDataFrame([("x", DAY, "Page", "/p", campaign, None, product, None, n, 0) for campaign, product, n in rows], SNAPSHOT)


def test_accents_are_folded_only_on_request(spark, snapshot):
    orders = spark.createDataFrame([], "brand string, date date, product_id string, orders long")
    plain = {(r.utm_campaign, r.product_id): r.sessions for r in marts.campaign_daily(snapshot, orders).collect()}
    assert plain == {("Café", "a"): 3, ("cafe", "a"): 1, ("CAFÉ", "b"): 2, ("ca fe", "a"): 4}
    folded = {(r.utm_campaign, r.product_id): r.sessions for r in marts.campaign_daily(snapshot, orders, "UNICODE_CI_AI").collect()}
    assert folded == {("Café", "a"): 4, ("CAFÉ", "b"): 2, ("ca fe", "a"): 4}


def test_shares_add_up_to_the_products_totals(spark, snapshot):
    products = spark.createDataFrame([("x", DAY, "a", 8, 80.0), ("x", DAY, "b", 4, 10.0), ("x", DAY, "unseen", 1, 5.0)],
                                     "brand string, date date, product_id string, orders long, total_sales double")
    got = {r.utm_campaign: (r.sessions, r.orders, r.sales) for r in marts.campaign_sales_daily(snapshot, products).collect()}
    assert got == {"CAFÉ": (6, pytest.approx(4 + 1), pytest.approx(40 + 2.5)), "ca fe": (4, pytest.approx(4), pytest.approx(40)),
                   None: (6, pytest.approx(3 + 1), pytest.approx(7.5 + 5))}


def test_weeks_count_orders_only_on_days_with_traffic(spark, snapshot):
    days = [DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=7)]
    orders = spark.createDataFrame([("x", day, "a", 2) for day in days], "brand string, date date, product_id string, orders long")
    got = {(r.week, r.utm_campaign): float(r.conversion_rate_pct) for r in marts.campaign_weekly(snapshot, orders).collect()}
    assert got[DAY, "cafe"] == 200 and got[DAY, "CAFÉ"] == 0 and {week for week, _ in got} == {DAY}
