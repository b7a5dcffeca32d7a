"""Text quality by a factorisation machine over hashed words and structure statistics.

The score of a text is linear in its features plus all pairwise interactions, whose weights
are inner products of low-rank factors.  The sum-of-squares identity turns the sum over
pairs into one pass over the features.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.llm.features import STRUCTURE, held_out, split_words, structure, training_sample
from varda.llm.tokens import slices
from varda.session import ship_package
from varda.sources.tables import read_table

BUCKETS = 1 << 14
RANK = 8
TRAIN_ROWS = 12_000


class Sparse(NamedTuple):
    """Rows of (feature, value) pairs, flat."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    rows: int


def _features(texts: pa.Array) -> Sparse:
    """Hashed words with damped, length-normalised counts, and one feature per structure statistic."""
    words = split_words(texts)
    stats = structure(texts, words)
    hashed = np.fromiter((zlib.crc32(w) % BUCKETS for w in pc.cast(words.words, pa.binary()).to_pylist()), np.int64, len(words.words))
    keys = np.sort(words.owner * BUCKETS + hashed[words.codes])
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    value = 1 + np.log(np.diff(np.append(first, len(keys))))
    row, n = keys[first] // BUCKETS, len(texts)
    value /= np.sqrt(np.bincount(row, value**2, n))[row]
    dense = np.arange(n * len(STRUCTURE))
    return Sparse(
        np.concatenate([row, dense // len(STRUCTURE)]),
        np.concatenate([keys[first] % BUCKETS, BUCKETS + dense % len(STRUCTURE)]),
        np.concatenate([value, stats.ravel()]),
        n,
    )


class FactorisationMachine:
    """Logistic factorisation machine, trained with AdaGrad on mini-batches."""

    def __init__(self, features: int, rank: int = RANK, seed: int = 0) -> None:
        self.bias = 0.0
        self.weights = np.zeros((features, 1 + rank))
        self.weights[:, 1:] = np.random.default_rng(seed).normal(0, 0.01, (features, rank))
        self.centre, self.spread = np.zeros(len(STRUCTURE)), np.ones(len(STRUCTURE))

    def _scaled(self, x: Sparse) -> np.ndarray:
        value, dense = x.value.copy(), x.feature >= BUCKETS
        at = x.feature[dense] - BUCKETS
        value[dense] = np.clip((value[dense] - self.centre[at]) / self.spread[at], -4, 4)
        return value

    def _sums(self, x: Sparse, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The margins, and each row's sum of value times factors."""
        terms = self.weights[x.feature] * value[:, None]
        summed = np.stack([np.bincount(x.row, t, x.rows) for t in terms.T], axis=1)
        squares = np.bincount(x.row, (terms[:, 1:] ** 2).sum(axis=1), x.rows)
        return self.bias + summed[:, 0] + 0.5 * ((summed[:, 1:] ** 2).sum(axis=1) - squares), summed[:, 1:]

    def score(self, x: Sparse) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(x, self._scaled(x))[0], -30, 30)))

    def fit(self, x: Sparse, label: np.ndarray, epochs: int = 6, batch: int = 256, rate: float = 0.05, decay: float = 1e-4) -> None:
        stats = x.value[x.feature >= BUCKETS].reshape(-1, len(STRUCTURE))
        self.centre, self.spread = stats.mean(axis=0), stats.std(axis=0) + 1e-6
        value, order = self._scaled(x), np.argsort(x.row, kind="stable")
        bounds = np.searchsorted(x.row[order], np.arange(x.rows + 1))
        seen, seen_bias, rng = np.full(self.weights.shape, 1e-6), 1e-6, np.random.default_rng(1)
        for _ in range(epochs):
            shuffled = rng.permutation(x.rows)
            for some in np.array_split(shuffled, max(1, x.rows // batch)):
                size = bounds[some + 1] - bounds[some]
                at = order[np.repeat(bounds[some] - np.cumsum(size) + size, size) + np.arange(size.sum())]
                part = Sparse(np.repeat(np.arange(len(some)), size), x.feature[at], value[at], len(some))
                margin, sums = self._sums(part, part.value)
                slope = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[some]) / len(some)
                v, s = part.value[:, None], slope[part.row][:, None]
                step = np.hstack([s * v, s * v * (sums[part.row] - self.weights[part.feature, 1:] * v)])
                used, where = np.unique(part.feature, return_inverse=True)
                total = np.stack([np.bincount(where, g, len(used)) for g in step.T], axis=1) + decay * self.weights[used] / len(some)
                seen[used] += total**2
                self.weights[used] -= rate * total / np.sqrt(seen[used])
                seen_bias += slope.sum() ** 2
                self.bias -= rate * slope.sum() / seen_bias**0.5


def train_quality_model(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> FactorisationMachine:
    """Fit on about ``rows`` labelled documents, in one task; without labels every text scores 0.5."""
    ship_package(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = _features(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"part": [pickle.dumps((x, batch.column("label").to_numpy()))]})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = sorted(p for batch in batches for p in batch.column("part").to_pylist())
        model = FactorisationMachine(BUCKETS + len(STRUCTURE))
        if parts:
            found, labels_ = zip(*map(pickle.loads, parts), strict=True)
            before = np.cumsum([0, *(x.rows for x in found)])
            rows_ = np.concatenate([x.row + b for x, b in zip(found, before, strict=False)])
            x = Sparse(rows_, *(np.concatenate([p[i] for p in found]) for i in (1, 2)), int(before[-1]))
            model.fit(x, np.concatenate(labels_))
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    sample = training_sample(documents, labels, "quality", rows).select("text", "label")
    return pickle.loads(sample.mapInArrow(encode, "part binary").repartition(1).mapInArrow(fit, "model binary").collect()[0][0])


def score_quality(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, score) for every row of ``documents`` (doc_id, text); the score rises with quality.

    Null and empty texts are scored by their structure statistics, all zero.  Repeated rows
    get equal scores; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8_000_000):
            found = shared.value.score(_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def quality_column(spark: SparkSession, text: Column, model: FactorisationMachine) -> Column:
    """The score of ``text`` in every row, equal to that of ``score_quality``, for use beside other columns."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        parts = slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", 2_000_000)
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(_features(p.column("text"))) for p in parts)]))

    return F.arrow_udf(score, "double")(text.cast("string"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a model of the labelled ones; scores from 0.3 count as good."""
    documents = read_table(spark, tables_dir, "documents")
    scored = score_quality(documents, train_quality_model(documents, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
