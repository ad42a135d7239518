"""Strings of 100 bytes that occur earlier in the corpus, found by sorting sampled suffixes.

The sample is a difference cover chosen by content: of the short grams in any 100-byte string, the one
with the smallest fingerprint is sampled. Two equal strings therefore hold a sampled position at the
same distance from their start. The steps are those of a suffix array built from a difference cover:

1. Name the sampled positions by their gram, sort the names, and go on with those that occur again.
2. Merge in the other positions: the string starts that share a sampled position form a cell, named by
   all its bytes. Of equal cells, all but the first repeat it wholly.
3. Where different cells share a gram, name again with longer grams.
4. Sort what is left by the whole 100 bytes: a string that equals the one before it is a repeat.

Names are 64-bit fingerprints of whole strings, so that a name costs the same at any length. Between
the steps, a filter of fixed size tells the tasks which names are still of interest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.fingerprints import Prefixes, mix
from storelens.llm.texts import IdFilter, prepare_session
from storelens.session import scratch_dir

LENGTH = 100
GRAM, LONG_GRAM = 24, 88
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def _raw(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _sampled(p: Prefixes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each 100-byte string of a text, the place and the name of its sampled gram."""
    grams = p.every(length)
    least = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64)  # of equal grams, the leftmost
    width, wanted = 1, LENGTH - length + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    places = (least & _LOW).astype(np.int64)
    return places, grams[places]


class _Cells:
    """The cells of one text: gram name, cell name, first and last string start."""

    def __init__(self, doc: int, tie: int, text: str | None):
        self.prefixes = Prefixes(_raw(text))
        places, grams = _sampled(self.prefixes, GRAM)
        self.first = np.append(0, np.flatnonzero(places[1:] != places[:-1]) + 1)
        self.last = np.append(self.first[1:], len(places)) - 1
        self.gram = grams[self.first]
        self.cell = self.prefixes.strings(self.first, self.last + LENGTH)
        self.doc, self.tie = np.full(len(self.first), doc), np.full(len(self.first), tie)
        #: Tells a cell from its copies elsewhere.
        self.place = mix(self.cell + mix(self.doc.view(np.uint64) + mix(self.tie.view(np.uint64) + self.first.view(np.uint64))))


def _scan(texts: DataFrame, schema: str, look: Callable[[_Cells], tuple], finish: Callable[..., tuple] = lambda *x: x) -> DataFrame:
    """The arrays that ``look`` takes from each text of 100 bytes or more, joined by batch, as rows."""
    names = [field.split()[0] for field in schema.split(", ")]

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["_doc"], batch["_tie"], batch["text"], strict=True)
            found = [look(_Cells(*row)) for row in rows if len(_raw(row[2])) >= LENGTH]
            if found:
                columns = finish(*map(np.concatenate, zip(*found, strict=True)))
                yield pd.DataFrame({n: c.view(np.int64) if c.dtype == np.uint64 else c for n, c in zip(names, columns, strict=True)})

    return texts.mapInPandas(scan, schema)


def _again(names: DataFrame) -> IdFilter:
    """A filter for the names that occur more than once."""
    return IdFilter(names.groupBy("name").count().where("count > 1"), "name")


def _settle(gram, cell, doc, tie, first, last) -> tuple:
    """Mark copies within a batch at once, and scatter them, so that frequent grams do not meet in one task."""
    order = np.lexsort((first, tie, doc, cell))
    new = np.append(True, cell[order][1:] != cell[order][:-1])[: len(order)]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    repeat = np.empty(len(order), bool)
    repeat[order] = np.logical_or.reduce([x[order] != x[head] for x in (doc, tie, first)])
    gram = np.where(repeat, mix(cell + first.view(np.uint64) + doc.view(np.uint64)), gram)
    return gram, cell, doc, tie, first * 256 + (last - first) * 2 + repeat


def find_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id", out: str = "repeats") -> DataFrame:
    """Add array ``out`` to every row: the first and last start of 100-byte strings that also start earlier.

    Earlier means a smaller ``key`` (an integer; null comes first), or the same document further left.
    The text counts as UTF-8; strings do not cross documents. Rows with equal keys are ordered by a
    digest of their text, and if that is equal too, they count as one document. The ranges are in no
    order and may overlap; ``covered`` turns them into bytes. Null when nothing repeats.
    """
    spark = documents.sparkSession
    prepare_session(spark)
    rows = documents.drop(out).withColumn(text, F.col(text).cast("string"))
    doubled = rows.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_rows")).where("_rows > 1")
    if doubled.isEmpty():
        rows = rows.withColumn("_tie", F.lit(0).cast("long"))
    else:
        rows = rows.join(doubled, F.col(key).eqNullSafe(F.col("_key")), "left")
        tie = F.when(F.col("_rows") > 1, F.xxhash64(text)).otherwise(F.lit(0))
        rows = rows.withColumn("_tie", tie).drop("_key", "_rows")
    rows = rows.withColumn("_doc", F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))))
    texts = rows.select("_doc", "_tie", F.col(text).alias("text"))

    grams = _again(_scan(texts, "name long", lambda c: (c.gram,)))

    def repeated_cells(c: _Cells) -> tuple:
        on = grams.may_hold(c.gram)
        return c.gram[on], c.cell[on], c.doc[on], c.tie[on], c.first[on], c.last[on]

    cells = _scan(texts, "gram long, cell long, _doc long, _tie long, at long", repeated_cells, _settle)
    gram, cell = Window.partitionBy("gram"), Window.partitionBy("gram", "cell").orderBy("_doc", "_tie", "at")
    place = F.struct("_doc", "_tie", "at")
    cells = cells.withColumn("start", F.first(place).over(cell)).withColumns({"low": F.min("cell").over(gram), "high": F.max("cell").over(gram)})
    repeat = (F.col("at") % 2 == 1) | (F.col("start") != place)
    cells = cells.withColumn("repeat", repeat).where("repeat or low != high")
    first = F.floor(F.col("at") / 256)
    path = scratch_dir(spark, "cells")
    cells.select("_doc", "_tie", "cell", first.alias("first"), (first + F.floor(F.col("at") % 256 / 2)).alias("last"), "repeat").write.parquet(path)
    cells = spark.read.parquet(path)

    def places(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            cell, doc, tie, first = (b[n].to_numpy(np.int64).view(np.uint64) for n in ("cell", "_doc", "_tie", "first"))
            yield pd.DataFrame({"place": mix(cell + mix(doc + mix(tie + first))).view(np.int64)})

    unclear = IdFilter(cells.where("not repeat").mapInPandas(places, "place long"), "place")

    def long_grams(c: _Cells) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """String starts in unclear cells, with the places and names of their long grams."""
        on = unclear.may_hold(c.place)
        starts = np.flatnonzero(np.repeat(on, c.last - c.first + 1))
        places, names = _sampled(c.prefixes, LONG_GRAM) if len(starts) else (starts, starts.view(np.uint64))
        return starts, places[starts], names[starts]

    def long_names(c: _Cells) -> tuple:
        _, places, names = long_grams(c)
        return (names[np.append(True, places[1:] != places[:-1])[: len(names)]],)

    longer = _again(_scan(texts, "name long", long_names))

    def whole_strings(c: _Cells) -> tuple:
        starts, _, names = long_grams(c)
        starts = starts[longer.may_hold(names)]
        return c.prefixes.every(LENGTH)[starts], np.full(len(starts), c.doc[0]), np.full(len(starts), c.tie[0]), starts

    strings = _scan(texts, "name long, _doc long, _tie long, first long", whole_strings)
    place = F.struct("_doc", "_tie", "first")
    same = Window.partitionBy("name").orderBy("_doc", "_tie", "first")
    strings = strings.withColumn("start", F.first(place).over(same)).where(F.col("start") != place)

    doc = ["_doc", "_tie"]
    ranges = cells.where("repeat").select(*doc, "first", "last").union(strings.select(*doc, "first", F.col("first").alias("last")))
    ranges = ranges.groupBy(*doc).agg(F.collect_list(F.struct("first", "last")).alias(out))
    return rows.join(ranges, doc, "left").drop(*doc)


def covered(raw: bytes, ranges: Iterable[dict] | None) -> np.ndarray:
    """For each byte of a text, whether a repeated string covers it."""
    steps = np.zeros(len(raw) + 1, np.int64)
    if ranges is not None and len(ranges):
        np.add.at(steps, [r["first"] for r in ranges], 1)
        np.add.at(steps, [r["last"] + LENGTH for r in ranges], -1)
    return np.cumsum(steps[:-1]) > 0
