"""Fetch report and catalog pages from each brand's store API as Spark data sources.

Each brand-day-report (or brand, for the catalog) is one input partition, so the
fetch runs in parallel on the executors while one shop is never paged
concurrently. The transport that performs a request is injected by name
(``module:Class``), so recorded responses can be replayed through the same code
path that a live run uses:

* report pages advance the offset by the page size until a page is short;
  throttled responses (429 or a THROTTLED error) are retried with backoff,
  honouring ``Retry-After``, up to ``max_attempts`` times;
* catalog pages follow the ``rel="next"`` link until it is absent or a page is empty.

Every response is returned as a landed page row, ready for the decoders.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import json
import re
import time

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from storelens.session import ship_package

REPORT_PAGE_SCHEMA = (
    "brand string, report_date date, report string, page_offset int, attempt int, "
    "fetched_at timestamp, http_status int, body string"
)
CATALOG_PAGE_SCHEMA = "brand string, page int, attempt int, fetched_at timestamp, http_status int, link string, body string"

PAGE_SIZE = 1000


def _load(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def is_throttled(status: int, body: str | None) -> bool:
    if status == 429:
        return True
    if status != 200 or not body:
        return False
    try:
        errors = json.loads(body).get("errors")
    except (ValueError, AttributeError):
        return False
    return isinstance(errors, list) and any(
        isinstance(e, dict) and isinstance(e.get("extensions"), dict) and e["extensions"].get("code") == "THROTTLED"
        for e in errors
    )


def report_row_count(body: str | None) -> int | None:
    """Rows of an ok report page, or None when the page is not a usable report."""
    try:
        table = json.loads(body)["data"]["shopifyqlQuery"]["tableData"]
        return len(table.get("rows") or [])
    except (TypeError, ValueError, KeyError, AttributeError):
        return None


class _Partition(InputPartition):
    def __init__(self, key: dict):
        self.key = key


def _backoff(attempt: int, retry_after: str | None, base: float, cap: float) -> float:
    if retry_after:
        try:
            return float(retry_after)
        except ValueError:
            pass
    return min(cap, base * (2 ** (attempt - 1)))


class _ReportReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        return [_Partition(k) for k in json.loads(self.options["requests"])]

    def read(self, partition):
        transport = _load(self.options["transport"])(self.options)
        page_size = int(self.options.get("page_size", PAGE_SIZE))
        max_attempts = int(self.options.get("max_attempts", 8))
        base, cap = float(self.options.get("backoff_seconds", 2)), float(self.options.get("backoff_cap", 30))
        k = partition.key
        day = dt.date.fromisoformat(k["date"])
        offset = 0
        while True:
            for attempt in range(1, max_attempts + 1):
                status, body, headers = transport.report(k["brand"], k["date"], k["report"], offset, attempt)
                yield (k["brand"], day, k["report"], offset, attempt, dt.datetime.now(dt.timezone.utc), status, body)
                if not is_throttled(status, body):
                    break
                transport.sleep(_backoff(attempt, (headers or {}).get("Retry-After"), base, cap))
            else:
                return
            if status != 200:
                return
            n = report_row_count(body)
            if n is None or n < page_size:
                return
            offset += page_size


class ReportPagesSource(DataSource):
    """``spark.read.format("storelens_report_pages")``: options ``requests`` (JSON list of
    ``{"brand", "date", "report"}``), ``transport`` (``module:Class``), ``page_size``, ``max_attempts``."""

    @classmethod
    def name(cls):
        return "storelens_report_pages"

    def schema(self):
        return REPORT_PAGE_SCHEMA

    def reader(self, schema):
        return _ReportReader(self.options)


_NEXT = re.compile(r'<([^>]*)>\s*;\s*rel="?next"?')


def next_link(link: str | None) -> str | None:
    """The URL marked rel="next" in a Link header, if any."""
    if not link:
        return None
    m = _NEXT.search(link)
    return m.group(1) if m else None


class _CatalogReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        return [_Partition(k) for k in json.loads(self.options["requests"])]

    def read(self, partition):
        transport = _load(self.options["transport"])(self.options)
        max_attempts = int(self.options.get("max_attempts", 8))
        base, cap = float(self.options.get("backoff_seconds", 2)), float(self.options.get("backoff_cap", 30))
        brand = partition.key["brand"]
        url, page = None, 1
        while True:
            for attempt in range(1, max_attempts + 1):
                status, body, headers = transport.catalog(brand, page, url, attempt)
                link = (headers or {}).get("Link")
                yield (brand, page, attempt, dt.datetime.now(dt.timezone.utc), status, link, body)
                if status != 429:
                    break
                transport.sleep(_backoff(attempt, (headers or {}).get("Retry-After"), base, cap))
            else:
                return
            if status != 200:
                return
            try:
                products = json.loads(body).get("products") or []
            except (TypeError, ValueError, AttributeError):
                return
            url = next_link(link)
            if not products or url is None:
                return
            page += 1


class CatalogPagesSource(DataSource):
    """``spark.read.format("storelens_catalog_pages")``: options ``requests`` (JSON list of
    ``{"brand"}``) and ``transport`` (``module:Class``)."""

    @classmethod
    def name(cls):
        return "storelens_catalog_pages"

    def schema(self):
        return CATALOG_PAGE_SCHEMA

    def reader(self, schema):
        return _CatalogReader(self.options)


def register(spark) -> None:
    """Make both formats available to ``spark.read.format``."""
    ship_package(spark)
    spark.dataSource.register(ReportPagesSource)
    spark.dataSource.register(CatalogPagesSource)


def _report_folder(brand: str, date: str, report: str) -> str:
    return hashlib.sha1("\n".join([brand, date, report]).encode()).hexdigest()


def record_reports(pages, path: str) -> None:
    """Store landed report pages so that ``ReplayTransport`` opens only those of the report it is asked for."""
    from pyspark.sql import functions as F

    folder = F.sha1(F.concat_ws("\n", "brand", F.date_format("report_date", "yyyy-MM-dd"), "report"))
    columns = ["run_id", "fetched_at", "page_offset", "attempt", "http_status", "body"]
    pages.select(*columns, folder.alias("of")).hint("rebalance", "of").write.partitionBy("of").parquet(path)


class ReplayTransport:
    """Serves recorded responses from landed page tables instead of calling the API.

    Options: ``catalog_pages`` (a Parquet path) and either ``recorded_reports`` (written by ``record_reports``) or
    ``report_pages`` (a Parquet path, searched whole for every report). A task reads only
    the recorded responses of its own brand (and day). A report request is answered from the latest
    recorded run of that brand-day and report.
    """

    def __init__(self, options: dict):
        self.options = options
        self._recorded = {}

    def sleep(self, seconds: float) -> None:
        return None

    def _responses(self, key, path, flt):
        if key not in self._recorded:
            import pyarrow.dataset as ds

            path = re.sub("^file:/+", "/", path)
            self._recorded[key] = ds.dataset(path).to_table(filter=flt).to_pandas()
        return self._recorded[key]

    def report(self, brand, date, report, offset, attempt):
        import pyarrow.dataset as ds

        if "recorded_reports" in self.options:
            path, flt = f"{self.options['recorded_reports']}/of={_report_folder(brand, date, report)}", None
        else:
            path = self.options["report_pages"]
            flt = ((ds.field("brand") == brand) & (ds.field("report") == report)
                   & (ds.field("report_date") == dt.date.fromisoformat(date)))
        t = self._responses(("report", brand, date, report), path, flt)
        if t.empty:
            return 404, None, {}
        run = t.sort_values(["fetched_at", "run_id"]).iloc[-1]["run_id"]
        hit = t[(t.run_id == run) & (t.page_offset == offset) & (t.attempt == attempt)]
        if hit.empty:
            return 404, None, {}
        r = hit.iloc[0]
        return int(r.http_status), r.body, {}

    def catalog(self, brand, page, url, attempt):
        import pyarrow.dataset as ds

        t = self._responses(("catalog", brand), self.options["catalog_pages"], ds.field("brand") == brand)
        if t.empty:
            return 404, None, {}
        sync = t.sort_values(["fetched_at", "sync_id"]).iloc[-1]["sync_id"]
        hit = t[(t.sync_id == sync) & (t.page == page)].sort_values("fetched_at")
        if len(hit) < attempt:
            return 404, None, {}
        r = hit.iloc[attempt - 1]
        return int(r.http_status), r.body, {"Link": r.link}


class HttpTransport:
    """Calls a live API. Options: ``report_url`` / ``catalog_url`` templates with ``{brand}``, and
    ``token_header``; the access token of each brand comes from option ``tokens`` (JSON object)."""

    def __init__(self, options: dict):
        self.options = options
        self.tokens = json.loads(options.get("tokens", "{}"))
        self.timeout = float(options.get("timeout_seconds", 60))

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)

    def _call(self, url: str, brand: str, payload: bytes | None = None):
        import urllib.error
        import urllib.request

        headers = {"Content-Type": "application/json"}
        if brand in self.tokens:
            headers[self.options.get("token_header", "X-Access-Token")] = self.tokens[brand]
        req = urllib.request.Request(url, data=payload, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), dict(resp.headers)
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), dict(e.headers or {})

    def report(self, brand, date, report, offset, attempt):
        query = self.options[f"query_{report}"].format(date=date, offset=offset, limit=PAGE_SIZE)
        payload = json.dumps({"query": query}).encode()
        return self._call(self.options["report_url"].format(brand=brand), brand, payload)

    def catalog(self, brand, page, url, attempt):
        return self._call(url or self.options["catalog_url"].format(brand=brand), brand)
