"""Read the raw input tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storelens import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` with the declared schema of ``name``.

    With ``strict``, the file's own schema must carry every declared column with
    the declared type, otherwise a ``ValueError`` is raised before any work.
    """
    schema = schemas.INPUTS[name]
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if strict:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def check_schema(actual, declared, what: str) -> None:
    """Raise ``ValueError`` unless ``actual`` has every declared field with its declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{what} does not match the declared schema: " + "; ".join(problems))


class Inputs:
    """The raw tables of one data folder, each read once per instance."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def brand_registry(self) -> DataFrame:
        return self._read("brand_registry")

    @cached_property
    def web_sessions(self) -> DataFrame:
        return self._read("web_sessions")

    @cached_property
    def page_views(self) -> DataFrame:
        return self._read("page_views")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self._read("order_lines")

    @cached_property
    def catalog_pages(self) -> DataFrame:
        return self._read("catalog_pages")

    @cached_property
    def landing_mapping(self) -> DataFrame:
        return self._read("landing_mapping")

    @cached_property
    def report_pages(self) -> DataFrame:
        return self._read("report_pages")
