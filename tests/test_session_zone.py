"""Results do not depend on the session time zone: local days and hours come from the report zone."""

from __future__ import annotations

import pytest

from storelens.plans import reports as R
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["product_hourly", "sessions_daily", "hourly_summary", "audit_catalog_syncs",
                                  "catalog_sync_state", "weekly_product_performance", "snapshot_as_of",
                                  "order_arrival_lag_profile", "arrival_lag_profile", "days_to_recompute"])
def test_same_rows_in_another_session_zone(spark, name):
    d = data_dir("sf0.001")
    base = spark_rows(getattr(R, name)(spark, d))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = spark_rows(getattr(R, name)(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert other == base
