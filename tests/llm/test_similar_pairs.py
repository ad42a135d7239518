"""Pairs of sets that share many signatures are compared once, and none is lost; the sets are made up for this test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from storelens.llm import similar_texts


def test_pairs_with_many_common_signatures_come_once(spark):
    held = {1: range(0, 60), 2: range(0, 60), 3: range(50, 110), 4: range(59, 119)}
    rows = [(s, i, 1000, i, *[0] * len(similar_texts.SKETCH)) for i, all_of in held.items() for s in all_of]
    df = spark.createDataFrame(rows, ", ".join(["signature long, id long, n int, c long", *[f"{s} long" for s in similar_texts.SKETCH]]))
    df = df.join(df.groupBy("signature").agg(F.count("*").alias("sets")), "signature")
    found = [tuple(r) for r in similar_texts._candidates(df).collect()]
    assert {*found} == {(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)}
    assert len(found) < 12


def test_sketches_tell_large_sets_apart():
    rng = np.random.default_rng(4)
    shared = rng.integers(0, 2**63, 700).astype(np.uint64)
    a, b = (np.unique(np.append(shared, rng.integers(0, 2**63, 300).astype(np.uint64))) for _ in range(2))
    differ = sum((x ^ y).bit_count() for x, y in zip(*[np.array(similar_texts._sketch(s)).view(np.uint64).tolist() for s in (a, b)], strict=True))
    assert 180 * differ > 20 * (len(a) + len(b))
