"""The shared building blocks of every report and job over one folder of input tables.

Each property is a lazily built DataFrame; reports compose them, and Catalyst
plans each final output as one query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import brands as B
from storelens.operators import mapping as M
from storelens.operators import orders as O
from storelens.operators import products as P
from storelens.operators import sessions as S
from storelens.session import DEFAULT_TZ
from storelens.sources.tables import Inputs


class StoreModel:
    """Inputs of one data folder and the derived tables the reports share."""

    def __init__(self, spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ):
        self.spark = spark
        self.tz = tz
        self.inputs = Inputs(spark, tables_dir)

    # brands -----------------------------------------------------------------
    @cached_property
    def usable_brands(self) -> DataFrame:
        return B.usable_brands(self.inputs.brand_registry)

    # mapping ----------------------------------------------------------------
    @cached_property
    def catalog_products(self) -> DataFrame:
        return M.decode_catalog_pages(self.inputs.catalog_pages)

    @cached_property
    def mapping(self) -> DataFrame:
        """The stored mapping after every landed catalog page was applied."""
        return M.upsert_mapping(self.inputs.landing_mapping, self.catalog_products)

    @cached_property
    def chosen_mapping(self) -> DataFrame:
        return M.choose_per_path_key(self.mapping)

    @cached_property
    def catalog_audit(self) -> DataFrame:
        return M.audit_catalog_syncs(self.inputs.catalog_pages, self.tz)

    # sessions ---------------------------------------------------------------
    @cached_property
    def landed_sessions(self) -> DataFrame:
        """Counted sessions that have a landing path (the snapshot's input)."""
        return S.counted_sessions(self.inputs.web_sessions, self.usable_brands, self.tz, require_path=True)

    @cached_property
    def all_sessions(self) -> DataFrame:
        """Counted sessions with or without a landing path, without their dimensions (the hourly totals' input)."""
        return S.counted_sessions(self.inputs.web_sessions, self.usable_brands, self.tz, dimensions=False)

    @cached_property
    def snapshot(self) -> DataFrame:
        """The daily snapshot with each row's product type (the marts' input)."""
        return S.sessions_daily(self.landed_sessions, self.chosen_mapping, with_type=True)

    @cached_property
    def sessions_daily(self) -> DataFrame:
        return self.snapshot.drop("product_type")

    @cached_property
    def sessions_hourly(self) -> DataFrame:
        return S.sessions_hourly(self.landed_sessions, self.chosen_mapping)

    @cached_property
    def sessions_by_hour(self) -> DataFrame:
        return S.sessions_by_hour(self.all_sessions)

    def hourly_summary(self, start: str, end: str) -> DataFrame:
        return S.densify_hours(self.sessions_by_hour, self.usable_brands, start, end)

    # orders -----------------------------------------------------------------
    @cached_property
    def usable_lines(self) -> DataFrame:
        return B.keep_brands(self.inputs.order_lines, self.usable_brands)

    @cached_property
    def daily_product_orders(self) -> DataFrame:
        return O.daily_product_orders(self.usable_lines)

    @cached_property
    def hourly_product_sales(self) -> DataFrame:
        return O.hourly_product_sales(self.usable_lines)

    # products ---------------------------------------------------------------
    @cached_property
    def hourly_product_traffic(self) -> DataFrame:
        return P.hourly_product_traffic_from_sessions(self.landed_sessions, self.chosen_mapping)

    @cached_property
    def product_hourly(self) -> DataFrame:
        return P.product_hourly(self.hourly_product_traffic, self.hourly_product_sales)

    @cached_property
    def product_daily(self) -> DataFrame:
        return P.product_daily_performance(self.product_hourly)

    # landed report pages -----------------------------------------------------
    @cached_property
    def classified_reports(self) -> DataFrame:
        from storelens.sources import report_pages as RP

        # Partitioned by run: the run audit needs no further shuffle, and the
        # decoder and the audit share this one exchange, so bodies are parsed once.
        return RP.classify_responses(self.inputs.report_pages).repartition("run_id")

    @cached_property
    def decoded_reports(self) -> DataFrame:
        from storelens.sources import report_pages as RP

        return RP.decode_report_pages(self.classified_reports)

    @cached_property
    def report_audit(self) -> DataFrame:
        from storelens.sources import report_pages as RP

        return RP.audit_report_pages(self.classified_reports)

    def _classified_report(self, report: str, days: tuple | None) -> DataFrame:
        """Responses of one report, of the (first, last) day if given: only these are read and parsed."""
        from storelens.sources import report_pages as RP

        pages = self.inputs.report_pages.where(F.col("report") == F.lit(report))
        if days:
            pages = pages.where(F.col("report_date").between(*map(F.lit, days)))
        return RP.classify_responses(pages).repartition("run_id")

    def report_runs(self, report: str, days: tuple | None = None) -> DataFrame:
        """(brand, date, run_id) of the chosen complete run per usable brand-day."""
        from storelens.sources import report_pages as RP

        audit = RP.audit_report_pages(self._classified_report(report, days))
        return RP.chosen_runs(audit, self.usable_brands, report)

    def report_rows(self, report: str, days: tuple | None = None, empty_runs: bool = False) -> DataFrame:
        """Decoded rows of the chosen complete run per usable brand-day, each with a reject ``reason``.

        With ``empty_runs``, chosen runs without rows are told too, by a row without ``row_index``.
        """
        from storelens.sources import report_pages as RP

        runs = self.report_runs(report, days)
        decoded = RP.decode_report_pages(self._classified_report(report, days))
        if report == "hourly_total":
            return RP.summary_rows(decoded, runs, empty_runs)
        return RP.report_rows(decoded, runs, with_hour=(report == "hourly_detail"), empty_runs=empty_runs)
