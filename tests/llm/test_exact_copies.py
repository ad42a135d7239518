"""Exact copies against a plain grouping, on small rows made up for these tests."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from storelens.llm import exact_copies

# Copies, near copies, nulls, empty texts, a very long text, repeated keys and a null key.
ROWS = [(1, "a b c"), (2, "a b c"), (3, "a b c "), (4, None), (5, ""), (6, "A b c"), (7, "x" * 300_000), (8, "x" * 300_000),
        (9, "x" * 299_999 + "y"), (2, "a b c"), (None, "a b c"), (None, "alone"), (10, "é"), (11, "é")]


@pytest.mark.parametrize("greatest", [True, False])
def test_copies_match_a_plain_grouping(spark, greatest):
    rows = ROWS + [(100 + i, "the same") for i in range(3000)] + [(5000 + i, f"text {i % 700}") for i in range(1400)]
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that large groups span several ranges
    try:
        found = exact_copies.find_copies(spark.createDataFrame(rows, "doc_id long, text string"), greatest=greatest).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    digests = {sha256(text.encode()).digest(): keys for text, keys in groups.items()}
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(groups)
    for r in found:
        keys = digests[bytes(r["digest"])]
        keep = (max if greatest else min)((k for k in keys if k is not None), default=None)
        assert r["row"]["doc_id"] in keys and (r["keep"], r["size"]) == (keep, len(keys))
        assert not r["kept"] or r["row"]["doc_id"] == keep


def test_rows_keep_their_columns_and_texts_can_be_normalised(spark):
    docs = spark.createDataFrame([(k, t, "kept", -1) for k, t in ROWS], "doc_id long, text string, digest string, part int")
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert left.where("digest = 'kept' and part = -1").count() == len({t or "" for _, t in ROWS})
    folded = exact_copies.drop_copies(docs, normal=lambda t: F.trim(F.lower(t)))
    assert sorted(r["doc_id"] or 0 for r in folded.collect()) == [0, 1, 4, 7, 9, 10, 11]
    assert exact_copies.drop_copies(docs.limit(0)).count() == 0
