"""Helpers shared by the operators that look at one text at a time."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import checkpoint_root, ship_package


def return_memory() -> None:
    """Give freed memory back to the system; a worker would keep it for itself from stage to stage."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


class Shared:
    """A value that each Python worker builds once, from data that the driver broadcasts.

    Workers live on from stage to stage, so the values of earlier stages are dropped (see ``drop_old``).
    """

    _built: dict[str, Any] = {}
    _used_by: dict[str, int | None] = {}

    def __init__(self, spark: SparkSession, data: Any, build: Callable[[Any], Any]):
        self.key, self.data, self.build = uuid.uuid4().hex, spark.sparkContext.broadcast(data), build

    @classmethod
    def drop_old(cls) -> int | None:
        """Free what only earlier stages used, and tell the stage that runs."""
        context = TaskContext.get()
        stage = context.stageId() if context else None
        for key in [k for k, used_by in cls._used_by.items() if used_by != stage]:
            del cls._built[key], cls._used_by[key]
        return_memory()
        return stage

    @classmethod
    def drop_all(cls) -> None:
        cls._built.clear()
        cls._used_by.clear()

    def get(self) -> Any:
        if self.key not in self._built:
            stage = self.drop_old()
            for key in [*self._built] if len(self._built) >= 8 else []:
                del self._built[key], self._used_by[key]
            self._built[self.key] = self.build(self.data.value)
            self._used_by[self.key] = stage
        return self._built[self.key]


def slices(batches: Iterable[Any], rows: int = 1000) -> Iterator[Any]:
    """The batches in smaller parts, so that what is worked out from one takes little memory."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def small_batches(spark: SparkSession) -> None:
    """Send 1,000 rows at a time to Python, unless the session has a number of its own.

    Whole texts are long: batches of Spark's default size take hundreds of megabytes on both sides.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(rows) == "10000":
        spark.conf.set(rows, "1000")


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps; it does so once the driver's JVM has collected their plans."""
    spark.sparkContext._jvm.System.gc()


def drop_table(spark: SparkSession, made: str) -> None:
    """Delete an intermediate table that this run has written to a folder of its own and no longer reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def prepare_session(spark: SparkSession) -> None:
    """Make checkpoints and functions on the executors work."""
    checkpoint_root(spark)
    ship_package(spark)
    small_batches(spark)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """A name for a working column that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_result(df: DataFrame, name: str, source: str, schema: str, work: Callable[[list[str]], Iterable[tuple]],
                free: bool = False) -> DataFrame:
    """Add struct column ``name`` (fields of ``schema``), worked out from each whole text in column ``source``.

    ``work`` gets the texts of a batch and gives one tuple for each; a null text counts as an empty
    one. All other columns stay; a column called ``name`` is replaced. With ``free``, shared values go when
    a task ends; idle workers would keep large ones while other stages need the memory.
    """
    ship_package(df.sparkSession)
    small_batches(df.sparkSession)
    fields = [field.split()[0] for field in schema.split(", ")]

    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        Shared.drop_old()
        gc.disable()  # the many short-lived strings hold no cycles, and looking for some takes a third of the time
        try:
            for texts in slices(batches):
                yield pd.DataFrame([*work([t or "" for t in texts])], columns=fields)
        finally:
            gc.enable()
            if free:
                Shared.drop_all()
                return_memory()

    return df.withColumn(name, run(F.col(source).cast("string")))


class IdFilter:
    """Tells which 64-bit ids are surely not in a table. Its size is fixed, so it can be broadcast at any scale.

    A few other ids pass too, more of them the larger the table; what passes is still to be compared.
    """

    BITS = 1 << 27

    def __init__(self, ids: DataFrame, column: str):
        bit = F.pmod(column, F.lit(self.BITS)) + 1
        found = ids.groupBy(F.bitmap_bucket_number(bit).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        bits = np.zeros(self.BITS // 8, np.uint8)
        for r in found.toLocalIterator():
            part = np.frombuffer(r["bits"], np.uint8)
            bits[(r["k"] - 1) * len(part) : r["k"] * len(part)] = part
        self.bits = Shared(ids.sparkSession, bits, lambda x: x)

    def may_hold(self, ids: np.ndarray) -> np.ndarray:
        bit = ids.view(np.int64) % self.BITS
        return (self.bits.get()[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def with_text(df: DataFrame, text: str, new_text: str) -> DataFrame:
    """Put ``new_text`` in place of the text and bring the length column up to date, if there is one."""
    df = df.withColumn(text, F.col(new_text))
    return df.withColumn("n_chars", F.length(text).cast(df.schema["n_chars"].dataType)) if "n_chars" in df.columns else df


def cut(text: str, spans: Iterable[tuple[int, int]], put: str = "") -> str:
    """The text with each of the ordered, disjoint spans replaced by ``put``."""
    parts, at = [], 0
    for start, end in spans:
        parts += [text[at:start], put]
        at = end
    return "".join([*parts, text[at:]])
