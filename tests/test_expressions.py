"""Column expressions on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from storelens.functions import expressions as X
from storelens.operators import brands as B


def _one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_path_key(spark):
    got = _one(spark, X.path_key("p"), [("/",), ("//",), ("/a//",), ("/a?x=1",), ("/Products/MUG/",), (None,)], "p string")
    assert got == ["/", "", "/a", "/a?x=1", "/products/mug", None]


def test_local_day_and_hour_in_kolkata(spark):
    data = [(dt.datetime(2024, 1, 1, 18, 29, 59, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 1, 1, 18, 30, 0, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(data, "ts timestamp")
    got = [tuple(r) for r in df.select(X.local_date("ts"), X.local_hour("ts")).collect()]
    assert got == [(dt.date(2024, 1, 1), 23), (dt.date(2024, 1, 2), 0)]


def test_local_time_ignores_session_zone(spark):
    data = [(dt.datetime(2024, 1, 1, 18, 30, 0, tzinfo=dt.timezone.utc),)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame(data, "ts timestamp")
        got = [tuple(r) for r in df.select(X.local_date("ts"), X.local_hour("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(dt.date(2024, 1, 2), 0)]


def test_rate_is_exact_and_rounds_half_up(spark):
    df = spark.createDataFrame([(23, 640), (1, 3), (10, 1), (0, 0), (5, 0), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(X.rate("n", "d", 100)).collect()]
    q = decimal.Decimal
    assert got == [q("3.5938"), q("33.3333"), q("1000.0000"), q("0.0000"), q("0.0000"), q("12.5000")]
    ratio = [r[0] for r in df.select(X.rate("n", "d")).collect()]
    assert ratio[0] == q("0.0359")


def test_units_and_net_amount(spark):
    df = spark.createDataFrame(
        [(q, p, d) for q, p, d in [(2, "10.00", "1.00"), (-1, "10.00", "2.00"), (None, "5.00", "0.00"),
                                   (1, None, "0.50")]],
        "q int, p string, d string",
    ).select("q", F.col("p").cast("decimal(12,2)").alias("p"), F.col("d").cast("decimal(12,2)").alias("d"))
    got = [(r[0], r[1]) for r in df.select(X.units("q"), X.net_amount("p", "q", "d")).collect()]
    q = decimal.Decimal
    assert got == [(2, q("19.00")), (0, q("-2.00")), (0, q("0.00")), (1, q("-0.50"))]


def test_blank_and_counts(spark):
    got = _one(spark, X.blank_to("c", "Unknown"), [("",), (None,), (" ",), ("x",)], "c string")
    assert got == ["Unknown", "Unknown", " ", "x"]
    ok = _one(spark, X.is_plain_count("c"), [("",), (None,), ("12",), ("-1",), ("3.5",), ("x",)], "c string")
    assert ok == [True, True, True, False, False, False]
    hours = _one(spark, X.is_plain_hour("c"), [("0",), ("23",), ("24",), ("-1",), ("x",), ("3.5",), ("",), (None,)],
                 "c string")
    assert hours == [True, True, False, False, False, False, False, False]


def test_day_range_validation():
    assert B.day_range("2024-02-28", "2024-03-01") == (dt.date(2024, 2, 28), dt.date(2024, 3, 1))
    with pytest.raises(ValueError):
        B.day_range("2024-03-01", "2024-02-28")
    with pytest.raises(ValueError):
        B.parse_day("2026-02-31")
    assert B.parse_day("2026-03-02T10:00:00") == dt.date(2026, 3, 2)


def test_brand_day_grid_is_inclusive(spark):
    brands = spark.createDataFrame([("a",), ("b",)], "brand string")
    assert B.brand_day_grid(brands, "2024-02-28", "2024-03-01").count() == 6


def test_decrypt_tokens(spark):
    # A made-up token encrypted with the made-up key 'fixture-key'.
    reg = spark.createDataFrame(
        [(1, "AAECAwQFBgcICQoLDA0ODw==:LQXG6yp484UXbeUmVK6WEw=="), (2, "plain"), (3, None),
         (4, "bad!:bad!"), (5, "AAEC:LQXG6yp484UXbeUmVK6WEw==")],
        "brand_index int, access_token string",
    ).withColumn("k", F.lit("fixture-key"))
    got = {r[0]: r[1] for r in B.decrypt_tokens(reg, F.col("k")).collect()}
    assert got == {1: "hello", 2: "plain", 3: None}


def test_format_local_and_parse_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 18, 30, 5, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert df.select(X.format_local("ts")).first()[0] == "2024-01-02T00:00:05+05:30"
    got = _one(spark, X.parse_day("c"), [("2026-03-02T10:00",), ("2026-02-31",), ("x",), (None,)], "c string")
    assert got == [dt.date(2026, 3, 2), None, None, None]


def test_small_operators(spark):
    from storelens.operators import sessions as S
    from storelens.operators.mapping import choose_per_path_key

    facts = spark.createDataFrame([("b", "/products/mug/", "9", None), ("b", "/x", None, None)],
                                  "brand string, landing_page_path string, product_id string, product_title string")
    mapping = spark.createDataFrame([("b", "/products/mug", "1", None, "Mug", None, None)],
                                    "brand string, landing_page_path string, product_id string, status string, "
                                    "title string, product_type string, last_synced_at timestamp")
    got = sorted(tuple(r) for r in S.enrich_products(facts, choose_per_path_key(mapping)).collect())
    assert got == [("b", "/products/mug/", "1", "Mug"), ("b", "/x", None, None)]
    rows = spark.createDataFrame([(3, 5, 0), (3, 7, 1), (4, 1, 0)], "hour int, sessions int, pos int")
    last = sorted(tuple(r) for r in S.latest_by_key(rows, ["hour"], ["pos"]).collect())
    assert last == [(3, 7, 1), (4, 1, 0)]
    brands = spark.createDataFrame([(0, "a"), (1, "b")], "brand_index int, brand string")
    assert B.select_brands(brands, tag="b", index=1).count() == 1
    with pytest.raises(ValueError):
        B.select_brands(brands, tag="b", index=0)
