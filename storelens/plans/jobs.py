"""End-to-end jobs: catalog sync, daily refresh, hourly rollup, hourly summary, today's refresh, backfills.

A job composes the operators for the whole brand and date scope into one plan
per output table and stores it with brand-day partition replacement, so every
run is idempotent: a rerun on the same inputs leaves every table unchanged.
Every stored brand-day is recorded, so a job that was stopped and is started again
with the same parameters rebuilds only the brand-days that are missing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.expressions import local_date, local_hour
from storelens.operators import brands as B
from storelens.operators import mapping as M
from storelens.operators import marts
from storelens.operators import orders as O
from storelens.operators import products as P
from storelens.operators import sessions as S
from storelens.plans.model import StoreModel
from storelens.plans.progress import Progress
from storelens.session import DEFAULT_TZ, fixed_partitions, scratch_dir
from storelens.sources.sinks import Warehouse

JOB_STATE = schemas.make_schema(
    ("brand", schemas.T.StringType(), False),
    ("key_name", schemas.T.StringType(), False),
    ("key_value", schemas.T.StringType(), True),
)
RESULT_COLUMNS = ["brand", "date", "output", "rows_written"]
DAILY_OUTPUTS = ["sessions_daily", "type_daily", "path_daily", "campaign_daily", "hourly_summary"]
HOURLY_OUTPUTS = ["sessions_hourly", "product_hourly"]
#: The large tables, which are built with each brand-day whole in one partition.
BY_DAY = ["sessions_daily", "sessions_hourly"]
#: Days that a job builds and stores at a time: a quarter. A stop loses the one table of these days that is in work.
BATCH_DAYS = 92
#: Text columns that older stored tables lack, with the value that their rows get.
ADDED_COLUMNS = {"sessions_daily": {"product_id": None, "product_title": None}, "type_daily": {"product_type": "Unknown"}}
SYNC_DAY = "last_product_sync_date"


class StoreJobs:
    """Jobs over one folder of input tables, storing into one warehouse root."""

    def __init__(self, spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                 tz: str = DEFAULT_TZ, landing_root: str | None = None, brand: str | None = None,
                 brand_index: int | None = None):
        """``landing_root``: read sessions from the landed table of ``plans.ingest.Landing`` (one row per
        session, partitioned by brand and local day in the same zone) instead of the raw records, so a
        scoped refresh reads only the partitions of its days. ``brand`` (a tag) and ``brand_index`` narrow
        every job to one usable brand; the stored days of all others stay as they are."""
        self.spark = spark
        self.tz = tz
        self.tables_dir = tables_dir
        self.model = StoreModel(spark, tables_dir, tz)
        self.model.usable_brands = B.select_brands(self.model.usable_brands, brand, brand_index)
        self.scope_key = [p for p in (brand, brand_index) if p is not None]
        self.wh = Warehouse(spark, warehouse_root or scratch_dir(spark, "warehouse"))
        self.landing_root = landing_root

    # ---- catalog ------------------------------------------------------------------------
    def stored_mapping(self) -> DataFrame:
        """The latest committed mapping version, else the landed mapping brought to the current shape."""
        v = self.wh.read_version("product_mapping", schemas.PRODUCT_MAPPING)
        if v is None:
            return schemas.conform(self.model.inputs.landing_mapping, schemas.PRODUCT_MAPPING)
        return v

    def job_state(self) -> DataFrame:
        v = self.wh.read_version("job_state", JOB_STATE)
        return v if v is not None else self.spark.createDataFrame([], JOB_STATE)

    def refresh_mapping(self, today: str) -> DataFrame:
        """Sync the catalogs of brands that no sync completed for today, and record the syncs that completed.

        Every landed response stands for a sync made so far, so a brand's sync applies all its landed pages in
        fetch order. One that lands late takes its place among the others. A brand whose sync of
        today is on record is left alone; when that holds for all, nothing is written.
        """
        day = B.parse_day(today)
        m = self.model
        synced_today = M.read_job_state(self.job_state(), SYNC_DAY).where(F.col("key_value") == F.lit(day.isoformat()))
        products = m.catalog_products.join(synced_today, "brand", "left_anti")
        if self.scope_key:
            products = B.keep_brands(products, m.usable_brands)
        if not self.wh.versions("product_mapping") or not products.isEmpty():
            self.wh.write_version(M.upsert_mapping(self.stored_mapping(), products), "product_mapping")
            synced = M.catalog_sync_state(m.catalog_audit, m.usable_brands).join(synced_today, "brand", "left_anti")
            self.wh.write_version(M.upsert_job_state(self.job_state(), synced).checkpoint(), "job_state")
        return self.stored_mapping()

    def chosen_mapping(self) -> DataFrame:
        """The mapping row per path key, from the stored mapping or, before the first sync,
        from every landed catalog page applied to the landed mapping."""
        stored = self.wh.read_version("product_mapping", schemas.PRODUCT_MAPPING)
        return M.choose_per_path_key(stored if stored is not None else self.model.mapping)

    # ---- inputs restricted to a scope ------------------------------------------------------
    def _sessions(self, start: dt.date, end: dt.date, visible=None) -> DataFrame:
        if self.landing_root:
            from storelens.plans.ingest import LANDED_SESSIONS

            landed = Warehouse(self.spark, self.landing_root).read("sessions", LANDED_SESSIONS, ["brand", "date"])
            s = landed.where(F.col("date").between(F.lit(start), F.lit(end))).select(
                *schemas.WEB_SESSIONS.fieldNames())
        else:
            s = S.filter_local_days(self.model.inputs.web_sessions, start, end, self.tz)
        if visible is not None:
            s = s.where(visible)
        return s

    def _lines(self, start: dt.date, end: dt.date, visible=None) -> DataFrame:
        lines = self.model.usable_lines.where(F.col("created_dt").between(F.lit(start), F.lit(end)))
        if visible is not None:
            lines = lines.where(visible)
        return lines

    # ---- runs -------------------------------------------------------------------------------
    @staticmethod
    def _batches(start: dt.date, end: dt.date, days: int) -> Iterable[tuple[dt.date, dt.date]]:
        while start <= end:
            last = min(end, start + dt.timedelta(days=days - 1))
            yield start, last
            start = last + dt.timedelta(days=1)

    def _run(self, job: str, start: str, end: str, params: list, outputs: list[str], batch_days: int,
             build: Callable[[dt.date, dt.date], Iterable[tuple[str, DataFrame]]]) -> DataFrame:
        """Store what ``build`` gives for the brand-days that this run has not stored yet.

        Returns the rows that each table holds for every brand-day of the run.
        """
        first, last = B.day_range(start, end)
        run = Progress(self.wh, job, [self.tables_dir, self.tz, first, last, *params, *self.scope_key])
        for s, e in self._batches(first, last, batch_days):
            missing = run.missing(B.brand_day_grid(self.model.usable_brands, s.isoformat(), e.isoformat()), outputs).checkpoint()
            days = missing.agg(F.min("date"), F.max("date")).first()
            if days[0] is None:
                continue
            left = {r["output"] for r in missing.select("output").distinct().collect()}
            for name, df in build(*days):
                if name in left:
                    scope = missing.where(F.col("output") == F.lit(name))
                    run.mark(name, self.wh.replace_days(df, name, scope, by_day=name in BY_DAY))
        run.finish()
        return run.marks().select(*RESULT_COLUMNS)

    # ---- jobs ------------------------------------------------------------------------------
    def _counted_by_day(self, start: dt.date, end: dt.date, visible=None) -> DataFrame:
        """The range's countable records, one per session, each brand-day whole in one partition."""
        records = S.countable(self._sessions(start, end, visible), self.model.usable_brands)
        return S.one_record_per_session_by_day(records, self.tz).where(F.col("date").between(F.lit(start), F.lit(end)))

    def daily_outputs(self, start: dt.date, end: dt.date, chosen: DataFrame, visible_sessions=None,
                      visible_lines=None, sessions: DataFrame | None = None):
        """The five daily tables for a date range, as (name, DataFrame) pairs."""
        brands = self.model.usable_brands
        if sessions is None:
            sessions = self._counted_by_day(start, end, visible_sessions)
        landed = S.counted_sessions(sessions, brands, self.tz, require_path=True, one_per_session=True)
        with fixed_partitions(self.spark):
            snapshot = S.sessions_daily(landed, chosen, with_type=True).checkpoint()
        orders = O.daily_product_orders(self._lines(start, end, visible_lines))
        counted = S.counted_sessions(sessions, brands, self.tz, one_per_session=True, dimensions=False)
        summary = S.densify_hours(S.sessions_by_hour(counted), brands, start.isoformat(), end.isoformat())
        return [
            ("sessions_daily", snapshot),
            ("type_daily", marts.type_daily(snapshot)),
            ("path_daily", marts.path_daily(snapshot, orders)),
            ("campaign_daily", marts.campaign_daily(snapshot, orders)),
            ("hourly_summary", summary),
        ]

    def hourly_outputs(self, start: dt.date, end: dt.date, chosen: DataFrame, sessions: DataFrame | None = None):
        """Hourly session detail and the hourly product rollup for a date range."""
        if sessions is None:
            sessions = self._counted_by_day(start, end)
        landed = S.counted_sessions(sessions, self.model.usable_brands, self.tz, require_path=True, one_per_session=True)
        with fixed_partitions(self.spark):
            detail = S.sessions_hourly(landed, chosen).checkpoint()
        lines = self._lines(start, end).where(O.placeable())
        rollup = P.product_hourly(P.hourly_product_traffic(detail), O.hourly_product_sales(lines))
        return [("sessions_hourly", detail), ("product_hourly", rollup)]

    def all_outputs(self, start: dt.date, end: dt.date, chosen: DataFrame):
        """All seven tables for a date range, from one pass over its sessions."""
        sessions = self._counted_by_day(start, end)
        return [*self.daily_outputs(start, end, chosen, sessions=sessions), *self.hourly_outputs(start, end, chosen, sessions)]

    def refresh_daily(self, start: str, end: str, today: str, batch_days: int = BATCH_DAYS) -> DataFrame:
        """Sync stale catalogs, then rebuild the snapshot, three marts and hourly summary per brand-day."""
        B.day_range(start, end)
        self.refresh_mapping(today)
        chosen = M.beside_traffic(self.chosen_mapping())
        return self._run("refresh_daily", start, end, [today], DAILY_OUTPUTS, batch_days,
                         lambda s, e: self.daily_outputs(s, e, chosen))

    def refresh_product_hourly(self, start: str, end: str, today: str, batch_days: int = BATCH_DAYS) -> DataFrame:
        """Sync stale catalogs, quarantine unplaceable order lines, rebuild hourly detail and rollup."""
        B.day_range(start, end)
        self.refresh_mapping(today)
        chosen = M.beside_traffic(self.chosen_mapping())
        self.wh.write_version(O.order_line_rejects(self.model.usable_lines), "order_line_rejects")
        return self._run("refresh_product_hourly", start, end, [today], HOURLY_OUTPUTS, batch_days,
                         lambda s, e: self.hourly_outputs(s, e, chosen))

    def rebuild(self, start: str, end: str, today: str, batch_days: int = BATCH_DAYS) -> DataFrame:
        """Rebuild all seven tables, to bring in or repair the brand that this object is limited to."""
        B.day_range(start, end)
        self.refresh_mapping(today)
        chosen = M.beside_traffic(self.chosen_mapping())
        return self._run("rebuild", start, end, [today], DAILY_OUTPUTS + HOURLY_OUTPUTS, batch_days,
                         lambda s, e: self.all_outputs(s, e, chosen))

    def reattribute_history(self) -> DataFrame:
        """Bring stored traffic in line with the current mapping, after catalog syncs changed it.

        A stored snapshot row is out of date when the product id, title or type that it was attributed with
        is not the one that its path has now. Only the brand-days with such rows are rewritten, in all tables that
        depend on the attribution. Returns these brand-days with the number of changed rows, their sessions, and
        the sessions that had no product before. The snapshot is replaced last, so a run that was
        stopped finds the same brand-days again.
        """
        chosen = M.beside_traffic(self.chosen_mapping())
        fields = ["product_id", "product_title", "product_type"]

        def renewed(rows: DataFrame, with_type: bool) -> DataFrame:
            return S.attach_products(rows.drop(*fields), chosen, with_type)

        stored = self.wh.read("sessions_daily", hidden=True)
        before = stored.select("brand", "date", "landing_page_path", "sessions", *[F.col(c).alias(f"old_{c}") for c in fields])
        changed = ~reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in fields])
        gained = F.when(F.col("old_product_id").isNull() & F.col("product_id").isNotNull(), F.col("sessions")).otherwise(0)
        found = renewed(before, True).where(changed).groupBy("brand", "date").agg(
            F.count(F.lit(1)).alias("changed_rows"), F.sum("sessions").alias("changed_sessions"), F.sum(gained).alias("gained_sessions")).checkpoint()
        if found.isEmpty():
            return found

        days = found.select("brand", "date")
        snapshot = renewed(self.wh.read("sessions_daily", days=days, hidden=True), True).checkpoint()
        detail = renewed(self.wh.read("sessions_hourly", days=days), False).checkpoint()
        lines = self.model.usable_lines.join(days.withColumnRenamed("date", "created_dt"), ["brand", "created_dt"], "left_semi")
        orders = O.daily_product_orders(lines)
        hourly_days = detail.select("brand", "date").distinct()  # days whose hourly tables were never built stay without them
        for name, df, scope in [
            ("type_daily", marts.type_daily(snapshot), days),
            ("path_daily", marts.path_daily(snapshot, orders), days),
            ("campaign_daily", marts.campaign_daily(snapshot, orders), days),
            ("product_hourly", P.product_hourly(P.hourly_product_traffic(detail), O.hourly_product_sales(lines)), hourly_days),
            ("sessions_hourly", detail, hourly_days),
            ("sessions_daily", snapshot, days),
        ]:
            self.wh.replace_days(df, name, scope, by_day=name in BY_DAY)
        return found

    def upgrade_tables(self) -> None:
        """Bring stored tables that an older release wrote to the current shape; tables of that shape stay as they are."""
        for name, added in ADDED_COLUMNS.items():
            self.wh.upgrade(name, added)
        self.wh.upgrade_version("product_mapping", schemas.PRODUCT_MAPPING)

    def refresh_hourly_summary(self, start: str, end: str) -> DataFrame:
        """Store exactly 24 zero-filled hourly rows per usable brand-day; returns the stored rows."""
        s, e = B.day_range(start, end)
        brands = self.model.usable_brands
        counted = S.counted_sessions(self._sessions(s, e), brands, self.tz, one_per_session=bool(self.landing_root),
                                     dimensions=False)
        summary = S.densify_hours(S.sessions_by_hour(counted), brands, start, end)
        scope = B.brand_day_grid(brands, start, end)
        self.wh.replace_days(summary, "hourly_summary", scope)
        return self.wh.read("hourly_summary", days=scope)

    def _take_lock(self, name: str, max_minutes: int):
        """Create this run's lock file unless another run's lock is younger than ``max_minutes``.

        Returns the lock path, or None when another run holds the lock. Locks of
        runs that died are never removed here; they simply expire.
        """
        import time
        import uuid

        folder, fs = self.wh._fs(self.wh.path(f"_locks/{name}"))
        now_ms = int(time.time() * 1000)
        if fs.exists(folder):
            for st in fs.listStatus(folder):
                if now_ms - st.getModificationTime() < max_minutes * 60_000:
                    return None
        mine, _ = self.wh._fs(self.wh.path(f"_locks/{name}/{uuid.uuid4().hex}"))
        fs.createNewFile(mine)
        for st in fs.listStatus(folder):
            other = st.getPath()
            if other.getName() != mine.getName() and now_ms - st.getModificationTime() < max_minutes * 60_000:
                fs.delete(mine, False)
                return None
        return mine

    def refresh_today(self, as_of: str, max_run_minutes: int = 120) -> DataFrame | None:
        """Rebuild today's five daily tables from the records visible at ``as_of`` (local time).

        Returns None, doing nothing, while another run of this job holds the lock.
        """
        from storelens.plans.reports import local_instant

        at = local_instant(as_of, self.tz)
        today = dt.datetime.fromisoformat(as_of).date()
        lock = self._take_lock("refresh_today", max_run_minutes)
        if lock is None:
            return None
        fs = self.wh._fs(lock.toString())[1]
        try:
            self.refresh_mapping(today.isoformat())
            chosen = M.beside_traffic(self.chosen_mapping())
            scope = B.brand_day_grid(self.model.usable_brands, today.isoformat(), today.isoformat())
            visible_s = (F.col("started_at") < F.lit(at)) & (F.col("received_at") <= F.lit(at))
            visible_l = F.col("exported_at") <= F.lit(at)
            outs = self.daily_outputs(today, today, chosen, visible_s, visible_l)
            held = [self.wh.replace_days(df, name, scope, by_day=name in BY_DAY).withColumn("output", F.lit(name)) for name, df in outs]
            return reduce(DataFrame.unionByName, held).select(*RESULT_COLUMNS)
        finally:
            fs.delete(lock, False)

    def backfill_from_report_pages(self, start: str, end: str) -> DataFrame:
        """Replace each brand-day's tables from its chosen complete report run; keep the old rows otherwise."""
        s, e = B.day_range(start, end)
        m = self.model
        grid = B.brand_day_grid(m.usable_brands, start, end)
        chosen = M.beside_traffic(self.chosen_mapping())
        # The rows tell the chosen runs too, empty ones among them, so responses are not parsed again for these.
        parsed = {r: m.report_rows(r, (s, e), empty_runs=True).checkpoint() for r in ("daily", "hourly_detail", "hourly_total")}
        runs = {r: df.select(F.col("run_brand").alias("brand"), "date").distinct().checkpoint() for r, df in parsed.items()}
        daily_rows, detail_rows, total_rows = (df.where(F.col("row_index").isNotNull()).drop("run_brand") for df in parsed.values())
        rejected = reduce(DataFrame.unionByName, [
            r.where(F.col("reason").isNotNull()).select("fetch_id", "row_index", "run_id", "brand", "date", "report",
                                                        "reason")
            for r in (daily_rows, detail_rows, total_rows)
        ])
        self.wh.write_version(rejected, "report_rejects")
        snapshot = S.report_facts(daily_rows, chosen, with_hour=False, with_type=True).drop("fetch_id", "row_index")
        detail = S.report_facts(detail_rows, chosen, with_hour=True).drop("fetch_id", "row_index")
        orders = O.daily_product_orders(self._lines(s, e))
        lines = self._lines(s, e).where(O.placeable())
        rollup = P.product_hourly(P.hourly_product_traffic(detail), O.hourly_product_sales(lines))
        summary = S.report_summary(total_rows, runs["hourly_total"])
        plan = [
            ("sessions_daily", snapshot, runs["daily"]),
            ("type_daily", marts.type_daily(snapshot), runs["daily"]),
            ("path_daily", marts.path_daily(snapshot, orders), runs["daily"]),
            ("campaign_daily", marts.campaign_daily(snapshot, orders), runs["daily"]),
            ("sessions_hourly", detail, runs["hourly_detail"]),
            ("product_hourly", rollup, runs["hourly_detail"]),
            ("hourly_summary", summary, runs["hourly_total"]),
        ]
        results = []
        for name, df, scope in plan:
            held = self.wh.replace_days(df, name, scope).withColumn("replaced", F.lit(True))
            results.append(
                grid.join(held, ["brand", "date"], "left").select(
                    "brand", "date", F.lit(name).alias("output"),
                    F.coalesce("replaced", F.lit(False)).alias("replaced"),
                    F.when(F.col("replaced"), F.col("rows_written")).alias("rows_written"),
                )
            )
        return reduce(DataFrame.unionByName, results)


# ---- registered queries: each runs a job into a fresh warehouse under the checkpoint root ----

SPAN_START = "2026-03-02"
SPAN_END = "2026-04-30"
TODAY = "2026-04-13"
AS_OF = "2026-04-10 14:00:00"


def refresh_mapping(spark: SparkSession, tables_dir: str, today: str = TODAY) -> DataFrame:
    return StoreJobs(spark, tables_dir).refresh_mapping(today)


def refresh_daily(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END,
                  today: str = TODAY) -> DataFrame:
    return StoreJobs(spark, tables_dir).refresh_daily(start, end, today)


def refresh_product_hourly(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END,
                           today: str = TODAY) -> DataFrame:
    return StoreJobs(spark, tables_dir).refresh_product_hourly(start, end, today)


def refresh_hourly_summary(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                           end: str = SPAN_END) -> DataFrame:
    return StoreJobs(spark, tables_dir).refresh_hourly_summary(start, end)


def refresh_today(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return StoreJobs(spark, tables_dir).refresh_today(as_of)


def rebuild_brand(spark: SparkSession, tables_dir: str, tag: str | None = "alder_home", index: int | None = 0,
                  start: str = SPAN_START, end: str = SPAN_END, today: str = TODAY) -> DataFrame:
    """Rebuild all tables of the brand that has this tag and registry index; no such brand is an error."""
    return StoreJobs(spark, tables_dir, brand=tag, brand_index=index).rebuild(start, end, today)


def backfill_from_report_pages(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                               end: str = SPAN_END) -> DataFrame:
    return StoreJobs(spark, tables_dir).backfill_from_report_pages(start, end)


def export_product_hourly(spark: SparkSession, tables_dir: str, url: str | None = None,
                          table: str = "product_hourly") -> DataFrame:
    """Export the hourly product rollup to a JDBC database, replacing each brand-day there.

    Without ``url``, an in-memory embedded database private to this process is used.
    Returns the table read back, audit column left out.
    """
    import uuid

    from storelens.plans.model import StoreModel
    from storelens.sources.jdbc import JdbcTarget

    driver = None
    if url is None:
        url = f"jdbc:derby:memory:storelens_{uuid.uuid4().hex[:12]};create=true"
        driver = "org.apache.derby.jdbc.EmbeddedDriver"
    target = JdbcTarget(spark, url, table, schemas.PRODUCT_HOURLY, driver=driver)
    rollup = StoreModel(spark, tables_dir).product_hourly.checkpoint()
    target.create()
    # The rollup covers all days, so every brand-day that the target holds is replaced, empty ones too.
    target.replace_days(rollup, batch_size=500, scope=rollup.select("brand", "date").union(target.read().select("brand", "date")))
    return target.read()


def replace_days(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Store session records per brand, local day and hour with brand-day replacement, twice.

    The requested scope is every brand seen in the records times every day of the
    range, so days without records are cleared; the second run leaves the table
    as the first one did. Returns the rows held per brand-day after both runs.
    """
    from storelens.sources.tables import read_table

    s, e = B.day_range(start, end)
    records = read_table(spark, tables_dir, "web_sessions")
    counts = (
        records.groupBy("brand", local_date("started_at").alias("date"), local_hour("started_at").alias("_h"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("session_id").alias("sessions"))
    )
    schema = schemas.make_schema(
        ("hour", schemas.T.IntegerType(), False),
        ("records", schemas.T.LongType(), False),
        ("sessions", schemas.T.LongType(), False),
        ("brand", schemas.T.StringType(), False),
        ("date", schemas.T.DateType(), False),
    )
    rows = counts.select(F.col("_h").cast("int").alias("hour"), "records", "sessions", "brand", "date")
    scope = records.select("brand").distinct().select("brand", F.explode(B.days_column(s, e)).alias("date"))
    wh = Warehouse(spark, scratch_dir(spark, "replace-days"))
    wh.replace_days(rows, "session_records_hourly", scope, schema)
    return wh.replace_days(rows, "session_records_hourly", scope, schema)
