"""Prepare a training corpus: good, distinct, clean documents, as token ids.

Each stage takes (spark, documents, folder of the tables) and returns a DataFrame. ``run`` writes every
result as Parquet in the shared work folder and reads it again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storelens.llm import decontamination, personal_data, quality, similar_texts, tokens
from storelens.llm.texts import read
from storelens.session import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_good(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_texts.keep_one(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return decontamination.remove_leaks(docs, read(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a placeholder for personal data."""
    return personal_data.mask(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of the vocabulary in the folder that TOKENIZER_DIR names."""
    return tokens.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_distinct),
    ("benchmark leaks", remove_benchmark),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{scratch_dir(spark, 'corpus')}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
