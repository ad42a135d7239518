"""Toxicity scores from the nearest labelled examples, by exact TF-IDF cosine over a block-max index.

Terms are all words of the examples and their beginnings. Their TF-IDF weights are raised for terms that stand
more often in toxic examples, since topics would decide otherwise. Posting lists give what the rarer terms add to
each cosine. The commonest terms have long lists, so examples lie in blocks of alike ones, and the largest weight of each
term in a block bounds what these terms can add there. Only examples that may still be among the nearest are worked out in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.decontamination import words
from storelens.llm.texts import Shared, ship_package, with_result

#: Labelled texts that the index is fitted on, chosen by a digest of their id.
MAX_EXAMPLES = 15_000
#: Beginnings of this length are terms too, so that other forms of a word are recognised.
BEGINNING = 5
#: Examples of average toxicity that each term starts with, so that a few chance hits say little.
PRIOR_EXAMPLES = 5
NEIGHBOURS = 25
#: Votes for the share of toxic examples that each score starts with.
PRIOR_VOTES = 1.0
#: Terms that count as common, examples in a block, and texts whose bounds are worked out at a time.
COMMON, BLOCK, TOGETHER = 512, 16, 64
#: Above this share of examples still in question, all of them are worked out; that is quicker than picking.
MANY = 0.1
#: Cosines are told to five decimals, so that rounding errors decide no rank.
DIGITS = 5


def term_counts(text: str) -> tuple[Counter[bytes], Counter[bytes]]:
    """How often each word occurs, and each beginning of a word, marked by a star."""
    found = words(text)
    return Counter(found), Counter([w[:BEGINNING] + b"*" for w in found if len(w) >= BEGINNING])


class Model(NamedTuple):
    """Terms with their weights, and the examples: ids, labels, and their vectors one after the other."""

    terms: list[bytes]
    weights: np.ndarray
    share: float
    ids: list[str]
    toxic: np.ndarray
    sizes: np.ndarray
    found: np.ndarray
    values: np.ndarray


class Weights:
    """Turns a text into its normalised TF-IDF vector."""

    def __init__(self, terms_and_weights: tuple[list[bytes], np.ndarray]):
        terms, self.weights = terms_and_weights
        self.ids = {term: i for i, term in enumerate(terms)}

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The known terms of a text, and their weights."""
        whole, starts = term_counts(text)
        n = len(whole) + len(starts)
        found = np.fromiter(map(self.ids.get, chain(whole, starts), repeat(-1)), np.int64, n)
        times = np.fromiter(chain(whole.values(), starts.values()), np.float64, n)[found >= 0]
        found = found[found >= 0]
        values = (1 + np.log(times)) * self.weights[found]
        return found, (values / (math.sqrt(values @ values) or 1)).astype(np.float32)


class Index:
    """All example vectors: posting lists of the rarer terms, and blocks with their maxima for the common ones."""

    def __init__(self, model: Model):
        self.weights, self.size = Weights((model.terms, model.weights)), len(model.ids)
        self.share, self.names, self.toxic = model.share, model.ids, model.toxic
        blocks = max(1, -(-self.size // BLOCK))
        self.lengths = np.bincount(model.found, minlength=len(model.terms))
        common = np.argsort(-self.lengths, kind="stable")[:COMMON]
        self.column = np.full(len(model.terms), -1)
        self.column[common] = np.arange(len(common))

        owner, column = np.repeat(np.arange(self.size), model.sizes), self.column[model.found]
        self.common = np.zeros((blocks * BLOCK, COMMON), np.float32)
        self.common[owner[column >= 0], column[column >= 0]] = model.values[column >= 0]
        # Examples with the same strongest terms lie side by side, so that the maxima of a block are near its members.
        strongest = np.argsort(-self.common[: self.size], axis=1, kind="stable")[:, :3]
        self.order = np.lexsort(strongest.T[::-1])
        self.common[: self.size] = self.common[self.order]
        self.maxima = np.ascontiguousarray(self.common.reshape(blocks, BLOCK, COMMON).max(1).T)
        place = np.empty(self.size, np.int64)
        place[self.order] = np.arange(self.size)

        self.lengths[common] = 0
        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(model.found[rare], kind="stable")]
        self.examples, self.values = place[owner[rare]], model.values[rare]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _from_rare(self, found: np.ndarray, values: np.ndarray) -> np.ndarray:
        """What the rarer terms of a text add to its cosine with each example."""
        starts, lengths = self.starts[found], self.lengths[found]
        ranges = [slice(a, b) for a, b in zip(starts.tolist(), (starts + lengths).tolist()) if a < b]
        if not ranges:
            return np.zeros(len(self.common))
        of = np.concatenate([self.examples[r] for r in ranges])
        return np.bincount(of, np.concatenate([self.values[r] for r in ranges]) * np.repeat(values, lengths), len(self.common))

    def nearest(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The NEIGHBOURS nearest examples of each text that share a term with it, and their cosines."""
        for first in range(0, len(texts), TOGETHER):
            vectors = [self.weights.vector(t) for t in texts[first : first + TOGETHER]]
            common = np.zeros((len(vectors), COMMON), np.float32)
            for row, (found, values) in zip(common, vectors):
                columns = self.column[found]
                row[columns[columns >= 0]] = values[columns >= 0]
            sums = [self._from_rare(*v) for v in vectors]
            left = [self._in_question(*v) for v in zip(sums, common, common @ self.maxima)]
            many = [i for i, some in enumerate(left) if len(some) > MANY * self.size]
            for i, rest in zip(many, common[many] @ self.common.T if many else ()):
                left[i] = self._best(sums[i] + rest)
            for rare, row, some in zip(sums, common, left):
                some = some[self._best(rare[some] + self.common[some] @ row)]
                yield self._ranked(some, rare[some] + (self.common[some] * row).sum(1, np.float64))

    def _best(self, cosines: np.ndarray) -> np.ndarray:
        """Places of the NEIGHBOURS greatest cosines, and of all that are as great up to rounding errors."""
        if len(cosines) <= NEIGHBOURS:
            return np.arange(len(cosines))
        return np.flatnonzero(cosines >= np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] - 2 * 10**-DIGITS)

    def _in_question(self, rare: np.ndarray, common: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Places of the examples whose greatest possible cosine reaches that of NEIGHBOURS others."""
        most = (rare.reshape(-1, BLOCK) + bounds[:, None]).ravel()
        if len(most) <= 2 * NEIGHBOURS:
            return np.arange(len(most))
        tried = np.argpartition(most, -2 * NEIGHBOURS)[-2 * NEIGHBOURS :]
        reached = np.partition(rare[tried] + self.common[tried] @ common, -NEIGHBOURS)[-NEIGHBOURS]
        return np.flatnonzero(most >= reached - 2 * 10**-DIGITS)

    def _ranked(self, places: np.ndarray, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines; of equally near ones, the first count."""
        near = np.round(cosines, DIGITS)
        places, near = places[near > 0], near[near > 0]
        examples = self.order[places]
        best = np.lexsort((examples, -near))[:NEIGHBOURS]
        return examples[best], near[best]

    def score(self, examples: np.ndarray, cosines: np.ndarray) -> float:
        """The share of toxic examples among the nearest; nearer examples weigh more."""
        nearness = 1 / (0.05 + np.maximum(0, 1 - cosines))
        toxic = PRIOR_VOTES * self.share + nearness @ self.toxic[examples]
        return float(toxic / (PRIOR_VOTES + nearness.sum()))


def _term_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"], strict=True):
            terms = [*chain(*term_counts(text or ""))]
            seen.update(terms)
            if label:
                toxic.update(terms)
    yield pd.DataFrame({"term": [*seen], "n": [*seen.values()], "bad": [toxic[t] for t in seen]})


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", toxic: str = "toxic") -> Model:
    """Fit on at most MAX_EXAMPLES labelled texts, with every term they hold; term weights come from them too.

    Labels that are null, or have no document, are left out. Without any label, all scores are 0.
    """
    spark = documents.sparkSession
    ship_package(spark)
    chosen = labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(toxic).cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("_key"), "_key").limit(MAX_EXAMPLES)
    texts = documents.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("text"))
    examples = texts.join(F.broadcast(chosen), "_key").select(F.col("_key").cast("string").alias("id"), "text", "toxic")

    size = examples.agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).first()
    share = (size["bad"] or 0) / max(1, size["n"])
    if not 0 < share < 1:
        none = np.zeros(0, np.int64)
        return Model([], np.zeros(0), share, [], none, none, none, np.zeros(0, np.float32))
    counts = examples.select("text", "toxic").mapInPandas(_term_counts, "term binary, n long, bad long")
    counts = counts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).toArrow().sort_by("term")
    terms, n, bad = counts["term"].to_pylist(), counts["n"].to_numpy(), counts["bad"].to_numpy()
    leaning = (bad + PRIOR_EXAMPLES * share) / (n + PRIOR_EXAMPLES) / share
    idf = np.log((2 + size["n"]) / (1 + n))
    fitted = idf * leaning**2
    weights = Shared(spark, (terms, fitted), Weights)

    def vectors(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [weights.get().vector(t or "") for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "toxic": batch["toxic"], "found": [f.astype(np.int32).tobytes() for f, _ in found],
                                "values": [v.tobytes() for _, v in found]})

    rows = examples.mapInPandas(vectors, "id string, toxic int, found binary, values binary").toArrow()
    rows = rows.sort_by([(name, "ascending") for name in ("id", "toxic", "found", "values")])
    found = rows["found"].to_pylist()
    return Model(terms, fitted, share, rows["id"].to_pylist(), rows["toxic"].to_numpy(), np.array([len(f) // 4 for f in found]),
                 np.frombuffer(b"".join(found), np.int32), np.frombuffer(b"".join(rows["values"].to_pylist()), np.float32))


def score(documents: DataFrame, model: Model, text: str = "text", out: str = "toxicity", evidence: str | None = None) -> DataFrame:
    """Add ``out`` (0 to 1) to every row, from its whole text alone; a null text counts as an empty one.

    With a name for ``evidence``, an array of that name has the examples that decided the score, nearest
    first: structs of ``id``, ``cosine`` and ``toxic``.
    """
    index = Shared(documents.sparkSession, model, Index)

    def work(texts):
        found = index.get()
        for examples, cosines in found.nearest(texts):
            told = [{"id": found.names[e], "cosine": float(c), "toxic": bool(found.toxic[e])} for e, c in zip(examples, cosines)] if evidence else None
            yield (found.score(examples, cosines), told)[: 2 if evidence else 1]

    schema = "score double" + ", examples array<struct<id:string,cosine:double,toxic:boolean>>" * bool(evidence)
    scored = with_result(documents, out, text, schema, work)
    if evidence:
        scored = scored.withColumn(evidence, F.col(f"{out}.examples"))
    return scored.withColumn(out, F.col(f"{out}.score"))
