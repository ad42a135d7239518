"""Groups of documents whose sets of five-word shingles are alike (Jaccard 0.8 or more), by PartEnum.

Sets of one size band share a partition of all shingles, with more parts than two linked sets can
differ in. So linked sets agree wholly on some part, and the fingerprint of that part is a signature
that they share. Sets that share a signature are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.components import components
from storelens.llm.fingerprints import mix, word_sets
from storelens.llm.texts import IdFilter, Shared, drop_table, free_shuffles, prepare_session, slices, with_result
from storelens.session import scratch_dir

SHINGLE = 5
#: Links need 100 * intersection >= PERCENT * union. Two linked sets then differ in a quarter of the smaller one at most.
PERCENT = 80
#: Sets below this size have a part for nearly every shingle; above, size bands double.
SMALL = 64
SMALL_PARTS = 1 << 16
#: Mean shingles in a part for the smallest set of a band.
LEAST_LOAD = 1.2
#: Texts sampled to learn which shingles are common, and the share of texts that makes them so.
SAMPLE_ROWS = 4_000
COMMON_SHARE = 0.005
#: Keys of this many bytes in all are sent to every executor, so that whole texts need no shuffle.
SENT_KEYS = 64 << 20
#: Columns of a set's sketch, 64 bits each.
SKETCH = tuple(f"s{i}" for i in range(16))
#: A set's most shared signatures, by which a pair that shares several is compared once.
MOST_SHARED = 16


def _digest(shingles: np.ndarray) -> int:
    """The id of a set of shingles."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> list[int]:
    """For each of 1,024 buckets, whether it holds an odd number of the shingles.

    Every bit in which two sketches differ stands for at least one shingle that only one of the sets has.
    """
    odd = np.bincount((shingles & np.uint64(64 * len(SKETCH) - 1)).astype(np.int64), minlength=64 * len(SKETCH)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _parts(shingles: np.ndarray, parts: int, common: np.ndarray) -> np.ndarray:
    """Signatures of a sorted set at one band.

    A linked set differs in ``len(shingles) // 4`` parts at most, so one more part than that is enough,
    if all sets choose theirs by the same order. The order begins with parts that say most: those with an
    uncommon shingle, then those with many. A set with too few parts has a signature that all such sets share.
    """
    spoilt = len(shingles) // 4
    part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    names = mix(np.add.reduceat(mix(shingles), starts) + part[starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(parts))
    if len(names) <= spoilt:
        return np.append(names, np.uint64(parts))
    rare = np.ones(len(shingles), np.int64)
    if len(common):
        rare[common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles] = 0
    said = np.minimum(np.add.reduceat(rare, starts), 1) * len(shingles) + np.diff(starts, append=len(shingles))
    return names[np.lexsort((names, -said))[: spoilt + 1]]


def signatures(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The signatures of a set at every size band that it belongs to; linked sets share one."""
    n, found = len(shingles), []
    if 0 < n < SMALL * 5 // 4:
        found.append(_parts(shingles, SMALL_PARTS, common))
    least = SMALL
    while least <= n:
        if 2 * n < 5 * least:
            found.append(_parts(shingles, int(least / LEAST_LOAD), common))
        least *= 2
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _common_shingles(texts: DataFrame) -> np.ndarray:
    rows = texts.count()
    sample = texts.sample(min(1.0, SAMPLE_ROWS / max(1, rows)), seed=1)

    def shingles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                yield pd.DataFrame({"shingle": word_sets(text or "", SHINGLE).view(np.int64)})

    often = sample.mapInPandas(shingles, "shingle long").groupBy("shingle").count()
    often = often.where(F.col("count") >= max(4, COMMON_SHARE * min(rows, SAMPLE_ROWS)))
    return np.sort(often.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _linked(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids that are alike enough, by comparing the sets themselves."""
    wanted = IdFilter(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id")

    def sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in slices(batches):
            rows = []
            for text in batch["text"]:
                shingles = word_sets(text or "", SHINGLE)
                name = _digest(shingles)
                if name not in seen and wanted.may_hold(np.array([name]))[0]:
                    seen.add(name)
                    rows.append((name, shingles.tobytes()))
            yield pd.DataFrame(rows, columns=["id", "shingles"])

    found = texts.mapInPandas(sets, "id long, shingles binary").dropDuplicates(["id"])

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= PERCENT * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    joined = pairs.join(found.toDF("a", "of_a"), "a").join(found.toDF("b", "of_b"), "b")
    return joined.where(alike("of_a", "of_b")).select("a", "b").checkpoint()


def _near_in_size(a: str, b: str):
    return (100 * F.least(a, b) >= PERCENT * F.greatest(a, b))


def _may_be_alike() -> Column:
    """False for pairs whose sketches differ in more bits than linked sets differ in shingles."""
    differ = sum(F.bit_count(F.col(s).bitwiseXOR(F.col(f"{s}_b"))) for s in SKETCH)
    return (100 + PERCENT) * differ <= (100 - PERCENT) * (F.col("n") + F.col("n_b"))


def _candidates(rows: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that share a signature and may be linked, but are in different groups so far.

    ``rows`` (signature, its number of ``sets``, id, n, group c, columns of SKETCH) holds each set once for a signature.
    Large texts that are somewhat alike share hundreds of signatures. These are ordered, the most shared first, and a
    pair is left to an earlier one that both sets have among their most shared. So none is lost: the first signature
    that a pair shares has no such earlier one.
    """
    order = Window.partitionBy("id").orderBy(F.desc("sets"), "signature")
    rows = rows.withColumn("rank", F.row_number().over(order))
    most = F.collect_list(F.when(F.col("rank") <= MOST_SHARED, F.col("signature")))
    rows = rows.withColumn("earlier", most.over(order.rowsBetween(Window.unboundedPreceding, -1))).drop("sets", "rank")
    other = rows.select("signature", *[F.col(c).alias(f"{c}_b") for c in rows.columns if c != "signature"])
    pairs = rows.join(other, "signature").where(
        (F.col("c") < F.col("c_b")) & _near_in_size("n", "n_b") & _may_be_alike() & ~F.arrays_overlap("earlier", "earlier_b"))
    return pairs.select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b"))


def similar_sets(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """(id, component) of all shingle sets in column ``text`` that are linked with another one.

    ``sketches`` has one row (id, columns of SKETCH) for each set.
    """
    spark = texts.sparkSession
    common = Shared(spark, _common_shingles(texts), lambda x: x)

    def signed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()  # copies within a partition are signed once
        for batch in slices(batches):
            names, ids, sizes = [], [], []
            for text in batch["text"]:
                shingles = word_sets(text or "", SHINGLE)
                if len(shingles) and (name := _digest(shingles)) not in seen:
                    seen.add(name)
                    names.append(signatures(shingles, common.get()))
                    ids.append(name)
                    sizes.append(len(shingles))
            if ids:
                counts = [*map(len, names)]
                yield pd.DataFrame({"signature": np.concatenate(names).view(np.int64), "id": np.repeat(ids, counts), "n": np.repeat(sizes, counts).astype(np.int32)})

    group = Window.partitionBy("signature")
    rows = texts.mapInPandas(signed, "signature long, id long, n int")
    rows = rows.withColumns({"first": F.min(F.struct("id", "n")).over(group), "last": F.max("id").over(group)}).where("first.id != last")
    path = scratch_dir(spark, "signatures")
    rows = rows.select("signature", "id", "n", F.col("first.id").alias("first"), F.col("first.n").alias("first_n"))
    rows.dropDuplicates(["signature", "id"]).write.parquet(path)  # copies in other partitions were signed too
    rows = spark.read.parquet(path)
    free_shuffles(spark)

    # First each set against the first one of its signatures; that joins most groups of near copies.
    tried = rows.where((F.col("id") != F.col("first")) & _near_in_size("n", "first_n")).select(F.col("first").alias("a"), F.col("id").alias("b")).distinct().checkpoint()
    links = _linked(texts, tried)
    joined = components(links)
    free_shuffles(spark)

    # Then all sets that share a signature but are still in different groups, if their sketches allow a link. Alike texts
    # share many signatures, and often with the same others, so of all signatures with the same sets only one is compared.
    rows = rows.join(joined, "id", "left").select("signature", "id", "n", F.coalesce("component", "id").alias("c"))
    shared_by = [F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("y"), F.count("*").alias("sets")]
    buckets = rows.groupBy("signature").agg(F.min("c").alias("low"), F.max("c").alias("high"), *shared_by).where("low != high")
    chosen = buckets.groupBy("x", "y", "sets").agg(F.min(F.struct("signature", "sets")).alias("s")).select("s.*")
    rest = _candidates(rows.join(chosen, "signature").join(sketches, "id")).distinct().join(tried, ["a", "b"], "left_anti").checkpoint()
    drop_table(spark, path)
    free_shuffles(spark)
    return components(links.union(_linked(texts, rest))) if not rest.isEmpty() else joined


def group_similar(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id), one row for each document.

    The component is the smallest key among all documents that links connect with this one; equal
    texts are linked. Documents without words stand alone, as their own component. Rows with equal
    keys are separate documents, and a null key is only chosen where there is no other.
    """
    prepare_session(documents.sparkSession)
    texts = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def sizes(all_texts: list[str]) -> Iterator[tuple]:
        for t in all_texts:
            shingles = word_sets(t, SHINGLE)
            yield len(shingles), _digest(shingles), *_sketch(shingles)

    fields = ", ".join(f"{name} long" for name in ("n", "id", *SKETCH))
    sized = with_result(texts, "sized", "text", fields, sizes).select("key", "sized.*").checkpoint()
    groups = similar_sets(texts.select("text"), sized.select("id", *SKETCH).dropDuplicates(["id"]))
    grouped = sized.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    firsts = grouped.where("n > 0").groupBy("component").agg(F.min("key").alias("first"))
    named = grouped.join(firsts, "component", "left")
    return named.select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                        F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("key")).alias("component_id"))


def keep_one(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows without near copies: of each group of similar documents, the one with the smallest key stays.

    Rows with equal keys stay or go together, and rows without a key stay.
    """
    groups = group_similar(documents, text, key)
    copies = groups.groupBy(key).agg(F.min(F.col(key) != F.col("component_id")).alias("copy")).where("copy").select(key).checkpoint()
    free_shuffles(documents.sparkSession)
    size = copies.agg(F.sum(16 + F.octet_length(F.col(key).cast("string")))).first()[0] or 0
    return documents.join(F.broadcast(copies) if size <= SENT_KEYS else copies, key, "left_anti").select(documents.columns)
