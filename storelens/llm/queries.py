"""The corpus operators over whole tables, each with its production parameters.

Every function takes (spark, folder of the tables) and returns one row per document or page, with the
counts and digests by which two runs can be compared.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import chat_repair, decontamination, exact_copies, html_text, personal_data, prefix_tree, quality, repeated_strings, sharding, similar_texts, tokens, toxicity, url_filter
from storelens.llm.texts import read


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document.

    ``base_sha256`` covers the spans of the four plain patterns, ``spans`` all spans.
    """
    found = personal_data.detect(read(spark, tables_dir, "documents"))
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["plain"])
    told = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.PLAIN), F.sha2(told(base), 256).alias("base_sha256"),
                        told(spans).alias("spans"))


def round_trip_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of the ids and of the text decoded from them.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.round_trip(read(spark, tables_dir, "documents"), file).select("doc_id", "tokens.*")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of every document that repeat ten words of a benchmark item."""
    documents, benchmark = (read(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.find_leaks(documents, benchmark).select("doc_id", "leaks.*")
    return found.withColumn("contaminated", F.col("n_hit") > 0)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document that the quality rules use, and whether it is kept."""
    judged = quality.judge(read(spark, tables_dir, "documents"), measures=True).select("doc_id", "quality.*")
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.withColumns({"base_failed": base_failed, "kept": F.col("failed").isNull()})


def assign_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """The shard of every document and its place there; the shards hold nearly equal numbers of bytes.

    Documents are ordered by a digest of their text, which shuffles the corpus and keeps copies together.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = read(spark, tables_dir, "documents").select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("digest"))
    placed = sharding.assign(sized, shards, "size", ["digest", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URL rule that fits each page, and whether the page is allowed."""
    return url_filter.judge(read(spark, tables_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document. A third of the ids is held out: their labels are never read."""
    documents, labels = (read(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.fit(documents, labels.where(~held_out))
    scored = toxicity.score(documents, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract(read(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, by five-word shingles."""
    return similar_texts.group_similar(read(spark, tables_dir, "documents"))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without the 100-byte strings that occur earlier, as a digest."""
    found = repeated_strings.find_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def told(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ranges in zip(texts, repeats, strict=True):
            raw = (text or "").encode("utf-8", "surrogatepass")
            gone = repeated_strings.covered(raw, ranges)
            spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            rows.append((len(raw), int(gone.sum()), spans, sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return found.select("doc_id", told("text", "repeats").alias("told")).select("doc_id", "told.*")


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of identical texts that every document belongs to; the newest one, with the largest id, stays."""
    found = exact_copies.find_copies(read(spark, tables_dir, "documents"), greatest=True)
    return found.select("row.doc_id", F.col("keep").alias("keep_id"), F.col("size").alias("group_size"), "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def describe_beginnings(turns: DataFrame) -> DataFrame:
    """The tree of common conversation beginnings over a table of turns, with a digest of the conversations that end at each node.

    The digest is SHA-256 of their ids in ascending order. It reads the ids of one node one after the other.
    """
    conversations = prefix_tree.paths(turns).checkpoint()
    nodes = prefix_tree.build(conversations)

    def digests(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = digest = None
        for batch in batches:
            done = []
            for node, conv_id in zip(batch["name"], batch["conv_id"], strict=True):
                if node == name:
                    digest.update(f",{conv_id}".encode())
                else:
                    done.append((name, digest and digest.hexdigest()))
                    name, digest = node, sha256(str(conv_id).encode())
            yield pd.DataFrame([d for d in done if d[1]], columns=["name", "ends_sha256"])
        yield pd.DataFrame([(name, digest.hexdigest())] if digest else [], columns=["name", "ends_sha256"])

    ends = prefix_tree.name_ends(conversations).repartition("name").sortWithinPartitions("name", "conv_id")
    ends = ends.mapInPandas(digests, "name binary, ends_sha256 string")
    return nodes.join(ends, "name", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in a table of turns, with a digest of the repaired turns."""
    told = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return chat_repair.repair(turns).withColumn("repaired_sha256", F.sha2(told.cast("binary"), 256)).drop("repaired")
