"""Toxicity scores by weak supervision.

Many weak voters, single insults and word beginnings that are frequent in
toxic examples, vote on a bounded sample of labelled documents. A generative
model of their votes estimates how accurate each voter is and how much voters
repeat each other, and gives each document a probability of being toxic. A
linear classifier learned from these probabilities then scores all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.context import read_table, staged
from equilake.llm.corpus import documents

#: Insults that vote whether or not the examples have them.
LEXICON = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
#: Labelled documents used, and patterns kept from them.
SAMPLE = 16_000
PATTERNS = 1_000
#: Voters in the generative model, whose cost grows with their square: the lexicon and the patterns that are surest to be
#: toxic. The classifier learns from all patterns.
VOTERS = 300
#: Lengths of the word beginnings that are patterns; a whole word ends in a full stop.
BEGINNINGS = (3, 4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")


def patterns(text: str | None) -> set[str]:
    """Whole words and word beginnings in lower case."""
    words = set(WORD.findall((text or "").lower()))
    return {w + "." for w in words}.union(*({w[:n] for w in words if len(w) >= n} for n in BEGINNINGS))


class Model(NamedTuple):
    """Score = logistic(bias + sum of the weights of the patterns that a text has)."""

    bias: float
    weights: dict[str, float]

    def scores(self, batch: pd.Series) -> pd.Series:
        first = {p[:3] for p in self.weights}
        total = [
            self.bias + sum(self.weights[p] for p in patterns(" ".join(
                w for w in set(WORD.findall((text or "").lower())) if w[:3] in first or w + "." in first)) if p in self.weights)
            for text in batch
        ]
        return pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))), dtype=float)


def posteriors(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability of class 1 of each row, from 0/1 votes alone.

    Expectation maximization for voters with a firing rate in either class. A
    silent voter abstains; that all are silent counts as one more vote. Voters
    that fire together within class 1 repeat each other: n of them count as n
    squared over the sum of their correlations.
    """
    votes = np.column_stack([votes, ~votes.any(axis=1)]).astype(float)
    p = np.where(votes[:, -1] > 0, 0.01, 0.9)
    for _ in range(rounds):
        weight = np.stack([1 - p, p])
        rate = (weight @ votes + 0.01) / (weight.sum(axis=1, keepdims=True) + 1)
        centred = (votes - rate[1]) * np.sqrt(p)[:, None]
        deviation = np.sqrt((centred**2).sum(axis=0)) + 1e-6
        alike = np.clip(centred.T @ centred / np.outer(deviation, deviation), 0, 1)
        np.fill_diagonal(alike, 1)
        fired = votes.sum(axis=1)
        share = fired / ((votes @ alike) * votes).sum(axis=1)
        logit = np.log((p.mean() + 1e-6) / (1 - p.mean() + 1e-6)) + share * (votes @ np.log(rate[1] / rate[0]))
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return p


def linear(x: np.ndarray, target: np.ndarray, rounds: int = 12, penalty: float = 1.0) -> tuple[float, np.ndarray]:
    """Bias and weights of a ridge logistic regression on probabilities, by Newton steps."""
    x = np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)
    ridge = np.full(x.shape[1], penalty, x.dtype)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1], x.dtype)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (target - p).astype(x.dtype) - ridge * w
        w = w + np.linalg.solve((x * (p * (1 - p) + 1e-4)[:, None].astype(x.dtype)).T @ x + np.diag(ridge), slope)
    return float(w[-1]), w[:-1]


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from at most ``sample`` documents with a label ``toxic``; without any, the lexicon alone decides."""
    chosen = (
        labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )

    def patterns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):  # a text has many times its size in patterns
                part = batch.slice(at, 100)
                found = pa.array([list(patterns(x.as_py())) for x in part["text"]], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([part["toxic"], found], ["toxic", "patterns"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("bigint").alias("toxic"), "text")
    rows = staged(rows.mapInArrow(patterns_of, "toxic bigint, patterns array<string>"), "patterns")
    often = (
        rows.select("toxic", F.explode("patterns").alias("pattern")).groupBy("pattern")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).where("n >= 4 and 2 * t > n")
        .orderBy(F.desc(F.col("t") * F.col("t") / F.col("n")), "pattern").limit(PATTERNS).collect()
    )
    names = list(dict.fromkeys([*(w + "." for w in LEXICON), *(r["pattern"] for r in often)]))
    known = F.array(*map(F.lit, names))
    found = rows.select(F.array_intersect("patterns", known).alias("p")).collect()
    if not often:
        return Model(-3.0, dict.fromkeys(names[: len(LEXICON)], 6.0))
    x, place = np.zeros((len(found), len(names)), np.float32), {p: i for i, p in enumerate(names)}
    for i, r in enumerate(found):
        x[i, [place[p] for p in r["p"]]] = 1
    sure = {r["pattern"] for r in often if r["t"] > 0.95 * r["n"]}
    voters = [i for i, p in enumerate(names) if i < len(LEXICON) or p in sure][:VOTERS]
    bias, weights = linear(x, posteriors(x[:, voters].astype(float)))
    return Model(bias, {p: float(w) for p, w in zip(names, weights) if w})


def score(text: Column, model: Model) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts get the score of a text without any pattern."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield model.scores(batch)

    return scores(text)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learned(docs: DataFrame, labels: DataFrame) -> Model:
    return fit(docs, labels.where(~held_out(F.col("doc_id"))))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half, with all their columns."""
    return docs.where(score(F.col("text"), learned(docs, labels)) < 0.5)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score and class of every document."""
    docs = documents(spark, root)
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         score(F.col("text"), learned(docs, read_table(spark, root, "labels"))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
