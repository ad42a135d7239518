"""Exact copies of a text, found by sorting the corpus by content.

Sampled splitters deal all texts into ranges, each range is sorted, so that equal texts lie side by side, and
every text is compared in full with its neighbour. The key is the last part of the order. So a text with very
many copies is spread over several ranges, and the first row of each group is the one that stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.texts import prepare_session
from storelens.session import scratch_dir

#: Texts are ordered by their first bytes and then by digest: as good as all bytes for bringing equals together,
#: and splitters stay small however long the texts are.
HEAD_BYTES = 64


def _starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Each batch without the texts, with a column that tells where a text differs from the one before."""
    before = None
    for batch in batches:
        if batch.num_rows:
            raw = batch.column("raw")
            new = np.ones(len(raw), bool)
            new[1:] = pc.not_equal(raw[1:], raw[:-1]).to_numpy(zero_copy_only=False)
            new[0] = before is None or raw[0] != before
            before = pa.scalar(raw[-1].as_py(), raw.type)
            yield pa.Table.from_batches([batch]).drop_columns(["raw"]).append_column("new", pa.array(new))


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell every row the key that its group keeps and the group's size in this range.

    The first and the last group may go on in the ranges beside this one; they are marked as ``edge``.
    """
    part, rest, first = TaskContext.get().partitionId(), None, True

    def told(rows: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal first
        if not rows.num_rows:
            return
        new = rows["new"].to_numpy()
        starts = np.flatnonzero(new)
        sizes = np.diff(starts, append=len(new))
        group = np.repeat(np.arange(len(starts)), sizes)
        edge = np.zeros(len(starts), bool)
        edge[0], edge[-1] = first, edge[-1] or last or (first and len(starts) == 1)
        first = False
        yield from pa.table({
            "row": rows["row"], "digest": rows["digest"], "keep": rows["key"].take(pa.array(starts[group])), "size": sizes[group],
            "leads": new, "edge": edge[group], "part": np.full(len(new), part, np.int32)}).to_batches()

    for table in _starts(batches):
        rest = table if rest is None else pa.concat_tables([rest, table])
        at = int(np.flatnonzero(rest["new"].to_numpy())[-1])
        yield from told(rest.slice(0, at), last=False)
        rest = rest.slice(at)
    if rest is not None:
        yield from told(rest, last=True)


def find_copies(documents: DataFrame, text: str = "text", key: str = "doc_id", greatest: bool = False,
                normal: Callable[[Column], Column] | None = None, carry: list[str] | None = None) -> DataFrame:
    """One row for each document: ``row`` (a struct of the columns ``carry``, by default the key alone), ``keep``
    (the key that stays), ``size`` (rows with this text), ``kept`` and ``digest`` (SHA-256 of the compared bytes).

    Texts are equal when ``normal`` makes the same string of them; by default they are compared as they are. A null
    text counts as an empty one. Of equal texts the row with the smallest key stays, or with ``greatest`` the
    largest; a null key stays only where there is no other. Of rows with equal texts and keys, one stays.
    """
    spark = documents.sparkSession
    prepare_session(spark)
    value = F.col(text).cast("string")
    raw = F.coalesce(normal(value) if normal else value, F.lit("")).cast("binary")
    rows = documents.select(F.struct(*(carry or [key])).alias("row"), F.col(key).alias("key"), raw.alias("raw"))
    rows = rows.withColumns({"digest": F.unhex(F.sha2("raw", 256)), "head": F.substring("raw", 1, HEAD_BYTES)})
    order = [F.col("head"), F.col("digest"), F.col("key").desc_nulls_last() if greatest else F.col("key").asc_nulls_last()]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("head")

    schema = T.StructType([rows.schema["row"], rows.schema["digest"], T.StructField("keep", rows.schema["key"].dataType),
                           *[T.StructField(*f) for f in (("size", T.LongType()), ("leads", T.BooleanType()), ("edge", T.BooleanType()), ("part", T.IntegerType()))]])
    path = scratch_dir(spark, "copies")
    ordered.mapInArrow(_groups, schema).write.parquet(path)
    found = spark.read.parquet(path)

    # Groups at the ends of a range, two rows for each range at most, are put together; ranges follow the order of the keys.
    edges = found.where("edge and leads").groupBy("digest").agg(
        F.min_by("keep", "part").alias("whole_keep"), F.sum("size").alias("whole_size"), F.min("part").alias("whole_part"))
    joined = found.join(F.broadcast(edges), "digest", "left")
    whole = F.col("whole_part").isNotNull()
    return joined.select("row", F.when(whole, F.col("whole_keep")).otherwise(F.col("keep")).alias("keep"), F.coalesce("whole_size", "size").alias("size"),
                         (F.col("leads") & F.coalesce(F.col("part") == F.col("whole_part"), F.lit(True))).alias("kept"), "digest")


def drop_copies(documents: DataFrame, text: str = "text", key: str = "doc_id", greatest: bool = False,
                normal: Callable[[Column], Column] | None = None) -> DataFrame:
    """The documents without copies: one row of each text stays, with all its columns (see ``find_copies``)."""
    return find_copies(documents, text, key, greatest, normal, documents.columns).where("kept").select("row.*")
