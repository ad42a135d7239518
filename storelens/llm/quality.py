"""Document quality rules, applied as a short-circuit cascade.

Every rule rejects or passes a text. A sample tells what each rule costs and how much it rejects;
the rules then run in the order of rejections per second, and a text leaves at its first failure.
The order changes the time taken, never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import cached_property
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.texts import free_name, with_result

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, j, 2**64) for j in range(WINDOW)], dtype=np.uint64)


class Text:
    """One text and its measures, each worked out when first asked for."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeat_words(self) -> int:
        """Words inside 8-word windows that the text holds at least twice."""
        n = len(self.words) - WINDOW + 1
        if n < 2:
            return 0
        names = np.fromiter(map(hash, self.words), np.int64, len(self.words)).view(np.uint64)
        windows = sum(names[j : j + n] * _FACTORS[j] for j in range(WINDOW))
        ordered = np.sort(windows)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(again):
            return 0
        starts = np.flatnonzero(np.isin(windows, again))
        steps = np.diff(starts, append=starts[-1] + WINDOW)
        return int(np.minimum(steps, WINDOW).sum())

    @cached_property
    def stutters(self) -> int:
        """Words equal to the word before."""
        return sum(map(eq, self.words, self.words[1:]))

    @cached_property
    def capitals(self) -> int:
        return sum(map(str.isupper, self.text))


#: Rejecting conditions by name. A text must pass all of them.
RULES: dict[str, Callable[[Text], bool]] = {
    "few_words": lambda t: len(t.words) < 20,
    "repeated_words": lambda t: 100 * t.repeat_words > 30 * len(t.words),
    "symbols": lambda t: 5 * t.symbols > len(t.words),
    "repeated_lines": lambda t: 2 * t.dup_lines > len(t.lines),
    "stuttering": lambda t: 5 * t.stutters > len(t.words),
    "capitals": lambda t: 2 * t.capitals > t.word_chars,
    "word_length": lambda t: not 2 * len(t.words) <= t.word_chars <= 25 * len(t.words),
}


def rule_order(documents: DataFrame, text: str = "text", sample_rows: int = 400) -> list[str]:
    """The rule names by rejections per second, measured on at most ``sample_rows`` texts in one task."""

    def measure(batches):
        for batch in batches:
            for name, rejects in RULES.items():
                fresh = [Text(t or "") for t in batch["text"]]
                began = time.perf_counter()
                rejected = sum(map(rejects, fresh))
                yield pd.DataFrame({"name": [name], "rejected": [float(rejected)], "cost": [time.perf_counter() - began]})

    sample = documents.select(F.col(text).cast("string").alias("text")).limit(sample_rows)
    measured = sample.mapInPandas(measure, "name string, rejected double, cost double").groupBy("name")
    rates = {r["name"]: r["rate"] for r in measured.agg((F.sum("rejected") / F.sum("cost")).alias("rate")).collect()}
    return sorted(RULES, key=lambda name: -(rates.get(name) or 0))


def first_failure(texts: Text, order: list[str]) -> str | None:
    """The first rule of the order that rejects the text."""
    return next((name for name in order if RULES[name](texts)), None)


def judge(documents: DataFrame, text: str = "text", out: str = "quality", measures: bool = False) -> DataFrame:
    """Add struct ``out`` to every row: ``failed`` (the rule that rejected it, null if kept).

    With ``measures``, the struct also has the counts that the rules use (``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``), for rejected texts too. A null text counts as
    an empty one and fails; repeated rows are judged alike; an empty table stays empty. When a text
    fails several rules, ``failed`` names the one that came first in the measured order.
    """
    order = rule_order(documents, text)

    def one(t):
        x = Text(t)
        failed = first_failure(x, order)
        return (len(x.words), x.word_chars, x.symbols, x.dup_lines, x.repeat_words, failed) if measures else (failed,)

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    return with_result(documents, out, text, counts * measures + "failed string", lambda texts: map(one, texts))


def keep_good(documents: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes every rule, with their columns as they were."""
    judged = free_name(documents, "quality")
    return judge(documents, text, judged).where(F.col(judged)["failed"].isNull()).drop(judged)
