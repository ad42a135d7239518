"""Catalog page decoding, sync audit and mapping reports, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest

from storelens import schemas
from storelens.operators import mapping as M
from storelens.plans import reports as R
from tests.compare import assert_same, rows, spark_rows
from tests.conftest import data_dir

KOLKATA = dt.timedelta(hours=5, minutes=30)


def _products(body):
    try:
        v = json.loads(body) if body is not None else None
    except ValueError:
        return None
    if not isinstance(v, dict):
        return None
    p = v.get("products")
    return p if isinstance(p, list) else []


def _s(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v) if not isinstance(v, (dict, list)) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_catalog_pages(spark, scale):
    d = data_dir(scale)
    pages = pd.read_parquet(f"{d}/catalog_pages.parquet")
    expected = []
    for r in pages.itertuples(index=False):
        if r.http_status != 200:
            continue
        for i, e in enumerate(_products(r.body) or []):
            if isinstance(e, dict):
                pid = e.get("id")
                expected.append((r.fetch_id, i, r.brand, r.sync_id, int(pid) if isinstance(pid, int) else None,
                                 _s(e.get("handle")), _s(e.get("title")), _s(e.get("status")),
                                 _s(e.get("product_type"))))
    got = R.decode_catalog_pages(spark, d).select("fetch_id", "position", "brand", "sync_id", "product_id", "handle",
                                                  "title", "status", "product_type")
    assert_same(spark_rows(got), rows(expected), "decode_catalog_pages")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_catalog_syncs(spark, scale):
    d = data_dir(scale)
    pages = pd.read_parquet(f"{d}/catalog_pages.parquet").sort_values(["fetched_at", "fetch_id"])
    expected = []
    for sync, g in pages.groupby("sync_id"):
        ok = int((g.http_status == 200).sum())
        thr = int((g.http_status == 429).sum())
        fails = g[(g.http_status != 200) & (g.http_status != 429)]
        failed = int(fails.iloc[0].http_status) if len(fails) else None
        n = sum(len([e for e in (_products(b) or []) if isinstance(e, dict)])
                for b in g[g.http_status == 200].body)
        last = g.iloc[-1]
        has_next = bool(last.link) and re.search(r'rel="?next"?', last.link) is not None
        last_n = len([e for e in (_products(last.body) or []) if isinstance(e, dict)]) if last.http_status == 200 else 0
        complete = failed is None and last.http_status == 200 and (last_n == 0 or not has_next)
        started = g.fetched_at.min().to_pydatetime()
        day = (started.astimezone(dt.timezone.utc).replace(tzinfo=None) + KOLKATA).date()
        expected.append((sync, g.brand.iloc[0], day, ok, thr, failed, n, complete))
    got = R.audit_catalog_syncs(spark, d).select("sync_id", "brand", "sync_day", "ok_pages", "throttled",
                                                 "failed_status", "products", "complete")
    assert_same(spark_rows(got), rows(expected), "audit_catalog_syncs")


def test_stale_brands_and_state(spark):
    d = data_dir("sf0.01")
    state = {r.brand: r.key_value for r in R.catalog_sync_state(spark, d).collect()}
    stale = {r.brand: r.last_sync_day for r in R.stale_catalog_brands(spark, d).collect()}
    usable = {r.brand for r in R.usable_brands(spark, d).collect()}
    assert set(stale) <= usable
    for b in usable - set(stale):
        assert state[b] == "2026-04-13"
    for b, last in stale.items():
        assert last is None or last.isoformat() < "2026-04-13"


def test_mapping_reports_are_consistent(spark):
    d = data_dir("sf0.01")
    after = R.upsert_mapping(spark, d)
    keys = [(r.brand, r.landing_page_path) for r in after.collect()]
    assert len(keys) == len(set(keys))
    changes = {(r.brand, r.landing_page_path): r.change for r in R.mapping_changes(spark, d).collect()}
    assert set(changes.values()) <= {"added", "updated", "resynced"}
    for r in R.catalog_renames(spark, d).collect():
        assert r.paths >= 2
    for r in R.mapping_fanout(spark, d).collect():
        assert r.mapping_rows >= 2 and r.product_ids <= r.mapping_rows


def test_a_sync_ends_at_an_empty_list_or_without_a_next_page(spark):
    # Made-up responses: what the last one of each sync lists, and its link.
    last = {1: ('[{"id": 1}]', '<u>; rel="next"'), 2: ('[{"id": 1}]', '<u>; rel="nextpage"'), 3: ("[]", '<u>; rel="next"'),
            4: ('[null, 5]', '<u>; rel="next"'), 5: ('[{"id": 1}]', '<u>; rel="previous", <v>; rel=next')}
    rows = [(i, "b", i, dt.datetime(2026, 3, 2), 1, 200, link, f'{{"products": {products}}}') for i, (products, link) in last.items()]
    audit = M.audit_catalog_syncs(spark.createDataFrame(rows, schemas.CATALOG_PAGES))
    assert {r.sync_id: r.complete for r in audit.collect()} == {1: False, 2: True, 3: True, 4: False, 5: False}
