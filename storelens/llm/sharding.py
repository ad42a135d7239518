"""Balanced shards: global prefix sums of the sizes, cut at equal targets.

Rows are put in one global order. Each partition of that order reports its total, so every row's place
in the whole is known from the totals before its partition and the running sum inside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.texts import prepare_session


def assign(rows: DataFrame, shards: int, size: str, order: list[str]) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long) to every row; the sums of ``size`` are as equal as whole rows allow.

    Shards are contiguous in the order of the given columns, and slots number a shard's rows from 0.
    A row belongs to the shard that holds the middle of its stretch, so a shard misses its target
    by less than one row at either end; a row larger than a shard may leave others empty. A null
    size counts as 0, and columns called ``shard`` or ``slot`` are replaced. Carry only the columns
    needed: they are written to the checkpoint folder once, since the order must not change between
    the totals and the sums.
    """
    spark = rows.sparkSession
    prepare_session(spark)
    rows = rows.drop("shard", "slot")
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_part", F.spark_partition_id()).checkpoint()
    weight = F.coalesce(F.col(size), F.lit(0)).cast("long")
    parts = ordered.groupBy("_part").agg(F.sum(weight).alias("size"), F.count("*").alias("rows")).toPandas()
    parts = parts.sort_values("_part")
    before = {part: (int(s), int(n)) for part, s, n in zip(
        parts["_part"], parts["size"].cumsum() - parts["size"], parts["rows"].cumsum() - parts["rows"], strict=True)}
    total = max(1, int(parts["size"].sum()))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = None
        for batch in batches:
            if len(batch):
                start, row = at or before[int(batch["_part"].iloc[0])]
                sizes = batch["_size"].to_numpy(np.int64)
                ends = start + np.cumsum(sizes)
                # Halves are avoided by comparing twice the middle with twice the total.
                shard = [min(shards - 1, (2 * end - own) * shards // (2 * total)) for end, own in zip(ends.tolist(), sizes.tolist())]
                at = int(ends[-1]), row + len(batch)
                yield batch.drop(columns=["_part", "_size"]).assign(shard=shard, slot=np.arange(row, at[1]))

    schema = T.StructType([*rows.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    placed = ordered.withColumn("_size", weight).mapInPandas(place, schema)
    firsts = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("slot").alias("first")).collect()}
    if not firsts:
        return placed
    first = F.create_map(*[F.lit(x) for pair in firsts.items() for x in pair])
    return placed.withColumn("slot", F.col("slot") - first[F.col("shard")])
