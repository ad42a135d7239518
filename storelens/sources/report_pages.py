"""Landed reporting-API responses: classify, decode into rows, audit runs, choose the run per brand-day.

Bodies are parsed once into Spark's VARIANT type, so a row can be told apart
as object, array, scalar or null without any Python, and cells are read by
name (object rows) or by position in the column list (array rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.schemas import DIMENSIONS

# Value columns a report row can carry, in the order the reports list them.
REPORT_FIELDS = ["hour_of_day", *DIMENSIONS, "sessions", "sessions_with_cart_additions"]
PAGE_SIZE = 1000
# The next JSON number outside of strings, after what comes before it. Numbers are put in quotes before parsing,
# since a variant keeps a number's value but not its spelling (3.0, 3.50, 1e2).
_NUMBER = r'''\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=[\s,\]}]|$)'''


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def classify_responses(pages: DataFrame) -> DataFrame:
    """Adds ``kind`` ('ok', 'throttled' or 'failed'), the column ``names`` and the raw ``rows``.

    A response is ok when its status is 200, its body is a JSON object without
    top-level errors, ``data.shopifyqlQuery`` is an object with empty or missing
    ``parseErrors`` and ``tableData`` is an object. It is throttled when its status
    is 429, or 200 with an error whose ``extensions.code`` is 'THROTTLED'.
    """
    v = F.try_parse_json(F.regexp_replace("body", _NUMBER, '$1"$2"'))
    errors = F.try_variant_get(v, "$.errors", "variant")
    error_list = F.try_variant_get(v, "$.errors", "array<variant>")
    no_errors = errors.isNull() | F.is_variant_null(errors) | F.coalesce(F.size(error_list) == 0, F.lit(False))
    q = F.try_variant_get(v, "$.data.shopifyqlQuery", "variant")
    parse_errors = F.try_variant_get(q, "$.parseErrors", "variant")
    parse_list = F.try_variant_get(q, "$.parseErrors", "array<variant>")
    no_parse_errors = parse_errors.isNull() | F.is_variant_null(parse_errors) | F.coalesce(F.size(parse_list) == 0, F.lit(False))
    table = F.try_variant_get(q, "$.tableData", "variant")
    ok = (
        (F.col("http_status") == 200)
        & v.isNotNull()
        & _is_object(v)
        & no_errors
        & q.isNotNull()
        & _is_object(q)
        & no_parse_errors
        & table.isNotNull()
        & _is_object(table)
    )
    throttled_error = F.coalesce(
        F.exists(error_list, lambda e: F.try_variant_get(e, "$.extensions.code", "string") == F.lit("THROTTLED")),
        F.lit(False),
    )
    throttled = (F.col("http_status") == 429) | ((F.col("http_status") == 200) & throttled_error)
    kind = F.when(ok, F.lit("ok")).when(throttled, F.lit("throttled")).otherwise(F.lit("failed"))
    names = F.transform(
        F.try_variant_get(table, "$.columns", "array<variant>"),
        lambda c: F.try_variant_get(c, "$.name", "string"),
    )
    rows = F.try_variant_get(table, "$.rows", "array<variant>")
    return pages.select(
        *[c for c in pages.columns if c != "body"],
        kind.alias("kind"),
        F.when(ok, names).alias("names"),
        F.when(ok, rows).alias("rows"),
    )


def _cell(row: Column, names: Column, field: str) -> Column:
    arr = _as_array(row)
    pos = F.array_position(names, F.lit(field))
    by_pos = F.when(pos > 0, F.try_element_at(arr, pos.cast("int")))
    return F.when(_is_object(row), F.try_variant_get(row, f"$.{field}", "string")).otherwise(
        F.try_variant_get(by_pos, "$", "string")
    )


def decode_report_pages(classified: DataFrame) -> DataFrame:
    """One row per object or array element of an ok response's rows, cells as text."""
    ok = classified.where(F.col("kind") == "ok")
    exploded = ok.select(
        "fetch_id", "run_id", "brand", "report_date", "report", "page_offset", "names",
        F.posexplode("rows").alias("row_index", "_row"),
    ).where(_is_object(F.col("_row")) | _as_array(F.col("_row")).isNotNull())
    return exploded.select(
        "fetch_id",
        F.col("row_index").cast("int").alias("row_index"),
        "run_id", "brand", "report_date", "report", "page_offset",
        *[_cell(F.col("_row"), F.col("names"), f).alias(f) for f in REPORT_FIELDS],
    )


def audit_report_pages(classified: DataFrame) -> DataFrame:
    """Per fetch run: response counts, decoded rows and whether the brand-day arrived complete.

    Complete means no failed response, ok pages at offsets 0, 1000, 2000, ...
    without gaps or repeats, every ok page but the last with at least 1000 rows,
    and the last with fewer.
    """
    n_rows = F.size(F.filter(F.col("rows"), lambda e: _is_object(e) | _as_array(e).isNotNull()))
    r = classified.select(
        "run_id", "brand", "report_date", "report", "fetched_at", "page_offset", "kind",
        F.when(F.col("kind") == "ok", n_rows).alias("n"),
    )
    is_ok = F.col("kind") == "ok"
    agg = r.groupBy("run_id").agg(
        F.min("brand").alias("brand"),
        F.min("report_date").alias("report_date"),
        F.min("report").alias("report"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(is_ok).alias("ok_pages"),
        F.count_if(F.col("kind") == "throttled").alias("throttled"),
        F.count_if(F.col("kind") == "failed").alias("failed"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("decoded_rows"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min(F.when(is_ok, F.col("page_offset"))).alias("_min_off"),
        F.max(F.when(is_ok, F.col("page_offset"))).alias("_max_off"),
        F.count_distinct(F.when(is_ok, F.col("page_offset"))).alias("_distinct_off"),
        F.count_if(is_ok & (F.pmod(F.col("page_offset"), F.lit(PAGE_SIZE)) != 0)).alias("_odd_off"),
        F.count_if(is_ok & (F.col("n") < PAGE_SIZE)).alias("_short"),
        F.max(F.when(is_ok, F.struct("page_offset", "n"))).alias("_last"),
    )
    complete = (
        (F.col("failed") == 0)
        & (F.col("ok_pages") > 0)
        & (F.col("_min_off") == 0)
        & (F.col("_distinct_off") == F.col("ok_pages"))
        & (F.col("_odd_off") == 0)
        & (F.col("_max_off") == (F.col("ok_pages") - 1) * PAGE_SIZE)
        & (F.col("_short") == 1)
        & (F.col("_last.n") < PAGE_SIZE)
    )
    return agg.select(
        "run_id", "brand", "report_date", "report", "responses", "ok_pages", "throttled", "failed",
        "decoded_rows", "last_fetched_at", F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def chosen_runs(audit: DataFrame, brands: DataFrame, report: str) -> DataFrame:
    """The run each usable brand-day loads: complete, latest last_fetched_at, then greatest run_id."""
    done = audit.where(F.col("complete") & (F.col("report") == report)).join(
        brands.select("brand"), "brand", "left_semi"
    )
    best = done.groupBy("brand", "report_date").agg(F.max(F.struct("last_fetched_at", "run_id")).alias("_b"))
    return best.select("brand", F.col("report_date").alias("date"), F.col("_b.run_id").alias("run_id"))


def _count_ok(c: str) -> Column:
    from storelens.functions.expressions import is_plain_count

    return is_plain_count(c)


def _of_runs(decoded: DataFrame, runs: DataFrame, empty_runs: bool) -> DataFrame:
    """The rows of the given runs; with ``empty_runs``, a run without rows has one that lacks a ``row_index``,
    and ``run_brand`` tells whose run each is."""
    if empty_runs:
        return decoded.join(runs.select("run_id", "date", F.col("brand").alias("run_brand")), "run_id", "right")
    return decoded.join(runs.select("run_id", "date"), "run_id")


def report_rows(decoded: DataFrame, runs: DataFrame, with_hour: bool, empty_runs: bool = False) -> DataFrame:
    """Decoded rows of the chosen runs with a ``reason`` (NULL when the row is kept)."""
    from storelens.functions.expressions import is_plain_hour

    rows = _of_runs(decoded, runs, empty_runs)
    path = F.col("landing_page_path")
    reason = F.when(path.isNull() | (path == F.lit("")), F.lit("blank_path")).when(
        ~(_count_ok("sessions") & _count_ok("sessions_with_cart_additions")), F.lit("bad_count")
    )
    if with_hour:
        reason = reason.when(~is_plain_hour("hour_of_day"), F.lit("bad_hour"))
    return rows.withColumn("reason", reason)


def summary_rows(decoded: DataFrame, runs: DataFrame, empty_runs: bool = False) -> DataFrame:
    """Rows of the chosen hourly-total runs with a ``reason`` (NULL when kept)."""
    from storelens.functions.expressions import is_plain_hour

    rows = _of_runs(decoded, runs, empty_runs)
    reason = F.when(~is_plain_hour("hour_of_day"), F.lit("bad_hour")).when(
        ~(_count_ok("sessions") & _count_ok("sessions_with_cart_additions")), F.lit("bad_count")
    )
    return rows.withColumn("reason", reason)


def last_row_per_hour(rows: DataFrame) -> DataFrame:
    """A repeated hour is replaced, not summed: the row last in (page_offset, row_index) wins."""
    latest = rows.groupBy("brand", "date", "hour").agg(
        F.max(F.struct("page_offset", "row_index", "sessions", "sessions_with_cart_additions")).alias("_w")
    )
    return latest.select(
        "brand", "date", "hour",
        F.col("_w.sessions").alias("sessions"),
        F.col("_w.sessions_with_cart_additions").alias("sessions_with_cart_additions"),
    )
