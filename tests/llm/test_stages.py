"""Filters and masks leave columns, order and clean rows alone; the rows are made up for this test."""

from __future__ import annotations

import random

from storelens.llm import decontamination, personal_data, quality, similar_texts


def test_columns_with_the_names_of_working_columns_stay(spark):
    rng = random.Random(6)
    # Invented sentences; the address belongs to nobody.
    prose = [" ".join(rng.choices([f"word{i}" for i in range(300)], k=80)) for _ in range(3)]
    rows = [("a", 1, prose[0], 9, "b"), ("a", 2, prose[0], 9, "b"), ("a", 3, prose[1] + " mail me@host.example", 9, "b"), ("a", 4, None, 9, "b"), ("a", 5, "", 9, "b")]
    docs = spark.createDataFrame(rows, "quality string, doc_id long, text string, left int, id string")
    benchmark = spark.createDataFrame([("i", prose[2])], "item_id string, text string")
    stages = {"good": quality.keep_good(docs), "distinct": similar_texts.keep_one(docs), "clean": decontamination.remove_leaks(docs, benchmark),
              "masked": personal_data.mask(docs)}
    found = {name: sorted(df.collect(), key=lambda r: r["doc_id"]) for name, df in stages.items()}
    assert all(df.columns == docs.columns for df in stages.values())
    assert all((r["quality"], r["left"], r["id"]) == ("a", 9, "b") for some in found.values() for r in some)
    assert {name: [r["doc_id"] for r in some] for name, some in found.items()} == {
        "good": [1, 2, 3], "distinct": [1, 3, 4, 5], "clean": [1, 2, 3, 4, 5], "masked": [1, 2, 3, 4, 5]}
    assert [r["text"] for r in found["masked"]] == [prose[0], prose[0], prose[1] + " mail [personal data]", None, ""]
    empty = docs.limit(0)
    assert [df.count() for df in (quality.keep_good(empty), similar_texts.keep_one(empty), decontamination.remove_leaks(empty, benchmark), personal_data.mask(empty))] == [0] * 4
