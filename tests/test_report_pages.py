"""Report page decoding and run audit, checked against a plain-Python reading of the same responses."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from storelens.plans import reports
from storelens.plans import reports as R
from storelens.sources.report_pages import REPORT_FIELDS
from tests.compare import assert_same, rows, spark_rows
from tests.conftest import data_dir


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float, str)):
        return str(v)
    return None


def _classify(status, body):
    try:
        v = json.loads(body) if body is not None else None
    except ValueError:
        v = None
    errs = v.get("errors") if isinstance(v, dict) else None
    if status == 429 or (status == 200 and isinstance(errs, list) and any(
            isinstance(e, dict) and isinstance(e.get("extensions"), dict)
            and e["extensions"].get("code") == "THROTTLED" for e in errs)):
        throttled = True
    else:
        throttled = False
    if status == 200 and isinstance(v, dict) and (errs is None or errs == []):
        q = (v.get("data") or {}).get("shopifyqlQuery") if isinstance(v.get("data"), dict) else None
        if isinstance(q, dict) and q.get("parseErrors") in (None, []) and isinstance(q.get("tableData"), dict):
            return "ok", q["tableData"]
    return ("throttled" if throttled else "failed"), None


def python_decode(pages: pd.DataFrame):
    out, audit = [], {}
    for r in pages.itertuples(index=False):
        kind, table = _classify(r.http_status, r.body)
        a = audit.setdefault(r.run_id, dict(n=0, ok=0, thr=0, fail=0, rows=0, last=None, offs=[]))
        a["n"] += 1
        a["last"] = max(a["last"], r.fetched_at) if a["last"] is not None else r.fetched_at
        if kind != "ok":
            a["thr" if kind == "throttled" else "fail"] += 1
            continue
        names = [c.get("name") if isinstance(c, dict) else None for c in (table.get("columns") or [])]
        n = 0
        for i, row in enumerate(table.get("rows") or []):
            if isinstance(row, dict):
                vals = {f: _text(row.get(f)) for f in REPORT_FIELDS}
            elif isinstance(row, list):
                vals = {f: (_text(row[names.index(f)]) if f in names and names.index(f) < len(row) else None)
                        for f in REPORT_FIELDS}
            else:
                continue
            n += 1
            out.append((r.fetch_id, i, r.run_id, r.brand, r.report_date, r.report, r.page_offset,
                        *[vals[f] for f in REPORT_FIELDS]))
        a["ok"] += 1
        a["rows"] += n
        a["offs"].append((r.page_offset, n))
    aud = []
    for run, a in audit.items():
        offs = sorted(a["offs"])
        complete = (a["fail"] == 0 and len(offs) > 0
                    and [o for o, _ in offs] == [k * 1000 for k in range(len(offs))]
                    and all(n >= 1000 for _, n in offs[:-1]) and offs[-1][1] < 1000)
        aud.append((run, a["n"], a["ok"], a["thr"], a["fail"], a["rows"], complete))
    return out, aud


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_decode_and_audit_match_python(spark, scale):
    d = data_dir(scale)
    pages = pd.read_parquet(f"{d}/report_pages.parquet").sort_values("fetch_id")
    expected_rows, expected_audit = python_decode(pages)
    got = reports.decode_report_pages(spark, d)
    assert_same(spark_rows(got.select("fetch_id", "row_index", "run_id", "brand", "report_date", "report",
                                      "page_offset", *REPORT_FIELDS)), rows(expected_rows), "decode")
    a = reports.audit_report_pages(spark, d).select(
        "run_id", "responses", "ok_pages", "throttled", "failed", "decoded_rows", "complete")
    assert_same(spark_rows(a), rows(expected_audit), "audit")


def test_small_cases(spark):
    # Made-up responses for the test: object, positional, short, null and scalar rows.
    body = json.dumps({"data": {"shopifyqlQuery": {"tableData": {
        "columns": [{"name": "hour_of_day"}, {"name": "sessions"}],
        "rows": [{"hour_of_day": "1", "sessions": 2}, [3, "4", 9], [5], None, 7]}, "parseErrors": []}}})
    throttled = json.dumps({"errors": [{"extensions": {"code": "THROTTLED"}}]})
    pdf = pd.DataFrame({
        "fetch_id": [1, 2, 3], "run_id": [10, 11, 12], "brand": ["b"] * 3,
        "report_date": [pd.Timestamp("2026-03-02").date()] * 3, "report": ["hourly_total"] * 3,
        "page_offset": [0, 0, 0], "attempt": [1, 1, 1],
        "fetched_at": [pd.Timestamp("2026-03-03", tz="UTC")] * 3, "http_status": [200, 200, 429],
        "body": [body, throttled, None],
    })
    from storelens import schemas
    from storelens.sources import report_pages as RP

    df = spark.createDataFrame(pdf, schemas.REPORT_PAGES)
    c = RP.classify_responses(df)
    dec = RP.decode_report_pages(c).select("row_index", "hour_of_day", "sessions").orderBy("row_index").collect()
    assert [tuple(r) for r in dec] == [(0, "1", "2"), (1, "3", "4"), (2, "5", None)]
    kinds = {r.fetch_id: r.kind for r in c.select("fetch_id", "kind").collect()}
    assert kinds == {1: "ok", 2: "throttled", 3: "throttled"}
    aud = {r.run_id: r.complete for r in RP.audit_report_pages(c).collect()}
    assert aud == {10: True, 11: False, 12: False}


def _python_chosen_rows(d, report):
    """Decoded rows of the chosen complete run per usable brand-day, in plain Python."""
    pages = pd.read_parquet(f"{d}/report_pages.parquet").sort_values("fetch_id")
    decoded, _ = python_decode(pages)
    runs = {}
    for r in pages.itertuples(index=False):
        a = runs.setdefault(r.run_id, dict(brand=r.brand, date=r.report_date, report=r.report, last=r.fetched_at))
        a["last"] = max(a["last"], r.fetched_at)
    _, audit = python_decode(pages)
    complete = {a[0] for a in audit if a[6]}
    reg = pd.read_parquet(f"{d}/brand_registry.parquet")
    usable = set()
    for r in reg.itertuples(index=False):
        if all(v is not None and v == v and v != "" for v in (r.shop_name, r.api_version, r.access_token,
                                                               r.db_database)):
            usable.add(r.brand_tag if r.brand_tag not in (None, "") and r.brand_tag == r.brand_tag
                       else f"brand_{r.brand_index}")
    best = {}
    for run, a in runs.items():
        if run in complete and a["report"] == report and a["brand"] in usable:
            k = (a["brand"], a["date"])
            if k not in best or (a["last"], run) > best[k]:
                best[k] = (a["last"], run)
    chosen = {v[1]: k for k, v in best.items()}
    rows_ = [r for r in decoded if r[2] in chosen]
    return rows_, chosen


def _plain_count(v):
    return v is None or v == "" or (v.isdigit() and v.isascii())


def _plain_hour(v):
    return v is not None and v.isdigit() and v.isascii() and 0 <= int(v) <= 23


def test_report_rows_follow_the_rules(spark):
    d = data_dir("sf0.01")
    for report, with_hour in (("daily", False), ("hourly_detail", True)):
        rows_, chosen = _python_chosen_rows(d, report)
        kept = []
        for r in rows_:
            vals = dict(zip(REPORT_FIELDS, r[7:]))
            if vals["landing_page_path"] in (None, ""):
                continue
            if not (_plain_count(vals["sessions"]) and _plain_count(vals["sessions_with_cart_additions"])):
                continue
            if with_hour and not _plain_hour(vals["hour_of_day"]):
                continue
            dims = [vals["landing_page_type"] or "Unknown"] + [vals[f] or None for f in REPORT_FIELDS[2:9]]
            kept.append((r[0], r[1], r[3], r[4], *([int(vals["hour_of_day"])] if with_hour else []), *dims,
                         int(vals["sessions"] or 0), int(vals["sessions_with_cart_additions"] or 0)))
        fn = R.report_hourly_detail if with_hour else R.report_snapshot
        cols = ["fetch_id", "row_index", "brand", "date", *(["hour"] if with_hour else []),
                *schemas_dims(), "sessions", "sessions_with_cart_additions"]
        assert_same(spark_rows(fn(spark, d).select(*cols)), rows(kept), report)


def schemas_dims():
    from storelens.schemas import DIMENSIONS

    return DIMENSIONS


def test_report_summary_follows_the_rules(spark):
    d = data_dir("sf0.01")
    rows_, chosen = _python_chosen_rows(d, "hourly_total")
    last = {}
    for r in sorted(rows_, key=lambda x: (x[6], x[1])):
        vals = dict(zip(REPORT_FIELDS, r[7:]))
        if not _plain_hour(vals["hour_of_day"]):
            continue
        if not (_plain_count(vals["sessions"]) and _plain_count(vals["sessions_with_cart_additions"])):
            continue
        last[(r[3], r[4], int(vals["hour_of_day"]))] = (int(vals["sessions"] or 0),
                                                      int(vals["sessions_with_cart_additions"] or 0))
    expected = []
    for brand, day in chosen.values():
        for h in range(24):
            s, a = last.get((brand, day, h), (0, 0))
            expected.append((brand, day, h, s, a, None))
    assert_same(spark_rows(R.report_hourly_summary(spark, d)), rows(expected), "hourly_total")


def test_numbers_keep_their_spelling_and_null_errors_are_none(spark):
    # Made-up responses with odd numbers and with errors that are null.
    table = '{"columns": [{"name": "sessions"}, {"name": "hour_of_day"}], "rows": [[3.0, 1e2], {"sessions": 3.50, "hour_of_day": "07"}, [true, null], "[1]"]}'
    bodies = [f'{{"errors": null, "data": {{"shopifyqlQuery": {{"tableData": {table}, "parseErrors": {errors}}}}}}}' for errors in ("null", "[]", '["x"]')]
    day = pd.Timestamp("2026-03-02")
    pages = [(i, i, "b", day.date(), "hourly_total", 0, 1, day.to_pydatetime(), 200, body) for i, body in enumerate(bodies)]
    from storelens import schemas
    from storelens.sources import report_pages as RP

    classified = RP.classify_responses(spark.createDataFrame(pages, schemas.REPORT_PAGES))
    got = {(r.fetch_id, r.row_index): (r.sessions, r.hour_of_day) for r in RP.decode_report_pages(classified).collect()}
    assert got == {(i, n): cells for i in (0, 1) for n, cells in enumerate([("3.0", "1e2"), ("3.50", "07"), ("true", None)])}
    assert {r.run_id: r.complete for r in RP.audit_report_pages(classified).collect()} == {0: True, 1: True, 2: False}


def test_complete_runs_without_rows_are_told(spark):
    from storelens.sources import report_pages as RP

    cells = ", ".join(f"{f} string" for f in REPORT_FIELDS)
    row = ("f1", 0, "full", "a", "daily", 0, *["1"] * len(REPORT_FIELDS))
    decoded = spark.createDataFrame([row], f"fetch_id string, row_index int, run_id string, brand string, report string, page_offset int, {cells}")
    runs = spark.createDataFrame([("a", "2026-03-02", "full"), ("b", "2026-03-02", "empty")], "brand string, date string, run_id string")
    got = RP.report_rows(decoded, runs, with_hour=False, empty_runs=True)
    assert {(r.run_brand, r.date, r.row_index) for r in got.collect()} == {("a", "2026-03-02", 0), ("b", "2026-03-02", None)}
    assert RP.report_rows(decoded, runs, with_hour=False).count() == 1
