"""Toxicity by gradient-boosted trees over dense text features, with calibrated scores.

The lexicon is learned: word stems that are far more frequent in toxic texts, counted in
one part of the labelled sample.  The trees are fitted on a second part and an isotonic
curve turns their margins into probabilities on a third.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.llm.features import Words, held_out, per_text, split_words, structure, training_sample
from varda.llm.tokens import slices
from varda.session import ship_package
from varda.sources.tables import read_table

TRAIN_ROWS = 24_000
STEMS = (4, 5, 7, 20)
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "u", "du", "dich", "dir", "dein", "deine", "ihr", "tu", "toi", "vous", "votre", "ton", "tú", "usted", "eres"]
NEAR = 5


def _stems(words: pa.Array) -> list[pa.Array]:
    """The words without edge punctuation and with look-alike characters undone, cut to each stem length."""
    plain = pc.utf8_trim(words, " .,;:!?\"'()[]*_-")
    for mark, letter in zip("013457@$", "oieastas", strict=True):
        plain = pc.replace_substring(plain, mark, letter)
    return [pc.utf8_slice_codeunits(plain, 0, n) for n in STEMS]


def _dense(texts: pa.Array, lexicons: list[pa.Array]) -> np.ndarray:
    """Lexicon counts and densities, nearness to the second person, structure and obfuscation."""
    words: Words = split_words(texts)
    owner, n = words.owner, len(texts)
    size = np.maximum(np.diff(words.bounds), 1)

    def flag(mask: pa.Array) -> np.ndarray:
        return mask.to_numpy(zero_copy_only=False)[words.codes].astype(bool)

    person = flag(pc.is_in(pc.utf8_trim(words.words, ".,;:!?"), pa.array(SECOND_PERSON)))
    seen = np.concatenate([[0], np.cumsum(person)])
    place = np.arange(len(owner))
    near = seen[np.minimum(place + NEAR + 1, words.bounds[owner + 1])] > seen[np.maximum(place - NEAR, words.bounds[owner])]
    columns = []
    for stems, lexicon in zip(_stems(words.words), lexicons, strict=True):
        hit = flag(pc.is_in(stems, lexicon))
        count = per_text(hit, owner, n)
        columns += [np.log1p(count), count / size]
    columns.append(per_text(hit & near, owner, n) / size)
    columns.append(per_text(flag(pc.match_substring_regex(words.words, r"\pL[0-9@$*]+\pL")), owner, n) / size)
    return np.column_stack([*columns, structure(texts, words)])


class Tree(NamedTuple):
    """A complete binary tree: one split per inner node, one value per leaf."""

    feature: np.ndarray
    edge: np.ndarray
    leaf: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        node, row = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(int(np.log2(len(self.leaf)))):
            node = 2 * node + 1 + (x[row, self.feature[node]] > self.edge[node])
        return self.leaf[node - len(self.feature)]


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64) -> list[Tree]:
    """Gradient boosting with log loss; splits lie at quantiles of the distinct values."""
    edges = [np.unique(np.quantile(np.unique(c), np.linspace(0, 1, bins + 1)[:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)])
    margin, trees = np.zeros(len(y)), []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = y - chance, chance * (1 - chance)
        inner = 2**depth - 1
        feature, edge, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            cut = np.full(width, bins + 2)
            for f, known in enumerate(edges):
                at = (node - first) * (bins + 2) + binned[:, f]
                g, h = (np.bincount(at, w, width * (bins + 2)).reshape(width, -1) for w in (slope, curve))
                left, low = g.cumsum(axis=1), h.cumsum(axis=1)
                total, high = left[:, -1:], low[:, -1:]
                gain = left**2 / (low + 1) + (total - left) ** 2 / (high - low + 1) - total**2 / (high + 1)
                gain = gain[:, : len(known)]
                top = gain.argmax(axis=1)
                better = gain[np.arange(width), top] > best + 1e-9
                best[better] = gain[np.arange(width), top][better]
                feature[first : first + width][better] = f
                edge[first : first + width][better] = known[top][better]
                cut[better] = top[better]
            row = node - first
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[row])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, curve))
        trees.append(Tree(feature, edge, rate * g / (h + 1)))
        margin += trees[-1](x)
    return trees


def isotonic(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the best non-decreasing curve from margins to probabilities (pool adjacent violators)."""
    blocks: list[list[float]] = []  # sum of y, weight, lowest and highest margin
    for m, label in sorted(zip(margin.tolist(), y.tolist(), strict=True)):
        blocks.append([label, 1, m, m])
        while len(blocks) > 1 and (blocks[-2][3] == blocks[-1][2] or blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]):
            total, weight, _, high = blocks.pop()
            blocks[-1][0] += total
            blocks[-1][1] += weight
            blocks[-1][3] = high
    means = np.array([(total + 0.01) / (weight + 0.02) for total, weight, _, _ in blocks])
    return np.ravel([[b[2], b[3]] for b in blocks]), np.repeat(np.maximum.accumulate(means), 2)


class ToxicityModel:
    """Lexicons, trees and calibration; scores Arrow arrays of texts."""

    def __init__(self, lexicons: list[pa.Array]) -> None:
        self.lexicons, self.trees, self.curve = lexicons, [], (np.zeros(1), np.full(1, 0.5))

    def features(self, texts: pa.Array) -> np.ndarray:
        return _dense(texts, self.lexicons)

    def margin(self, x: np.ndarray) -> np.ndarray:
        return sum((tree(x) for tree in self.trees), np.zeros(len(x)))

    def fit(self, x: np.ndarray, y: np.ndarray, calibration: np.ndarray) -> None:
        self.trees = boost(x[~calibration], y[~calibration])
        self.curve = isotonic(self.margin(x[calibration]), y[calibration])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The calibrated probability; a ten-thousandth of it keeps texts on one step in the order of their margins."""
        margin = self.margin(x)
        return 0.9999 * np.interp(margin, *self.curve) + 0.0001 / (1 + np.exp(-margin))


def _learn_lexicons(sample: DataFrame, least_texts: int = 5, lift: float = 20.0) -> list[pa.Array]:
    """For each stem length, the stems in at least ``least_texts`` toxic texts and ``lift`` times as common there."""

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            toxic = batch.column("label").to_numpy(zero_copy_only=False) == 1
            for n, cut in zip(STEMS, _stems(words.words), strict=True):
                coded = cut.dictionary_encode()
                pairs = np.unique(words.owner << 32 | coded.indices.to_numpy(zero_copy_only=False)[words.codes])
                stem, bad = pairs & 0xFFFFFFFF, toxic[pairs >> 32]
                count = [np.bincount(stem[some], minlength=len(coded.dictionary)) for some in (bad, ~bad)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(coded.dictionary), n)), coded.dictionary, *map(pa.array, count)], names=["n", "stem", "toxic", "other"]
                )

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    share = sizes.get(1, 0) / max(1, sizes.get(0, 0))
    counted = sample.mapInArrow(stems, "n long, stem string, toxic long, other long").groupBy("n", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    found = counted.where((F.col("toxic") >= least_texts) & (F.col("toxic") > lift * share * (F.col("other") + 0.5))).collect()
    return [pa.array(sorted(r["stem"] for r in found if r["n"] == n and r["stem"]), pa.string()) for n in STEMS]


def train_toxicity_model(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit on about ``rows`` labelled documents; without labels every text scores 0.5."""
    ship_package(documents.sparkSession)
    sample = training_sample(documents, labels, "toxic", rows)
    model = ToxicityModel(_learn_lexicons(sample.where("draw < 0.4").select("text", "label")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            table = np.column_stack([model.features(batch.column("text")), batch.column("label").to_numpy(), batch.column("draw").to_numpy()])
            yield pa.RecordBatch.from_pydict({"part": [pickle.dumps(table)]})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [pickle.loads(p) for batch in batches for p in batch.column("part").to_pylist()]
        if parts:
            table = np.concatenate(parts)
            table = table[np.lexsort(table.T)]
            model.fit(table[:, :-2], table[:, -2], table[:, -1] >= 0.8)
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    rest = sample.where("draw >= 0.4").mapInArrow(encode, "part binary")
    return pickle.loads(rest.repartition(1).mapInArrow(fit, "model binary").collect()[0][0])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``documents`` (doc_id, text); the score is a calibrated probability.

    Null and empty texts are scored by their features, all zero.  Repeated rows get equal
    scores; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8_000_000):
            found = shared.value.score(shared.value.features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones; scores from 0.5 count as toxic."""
    documents = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(documents, train_toxicity_model(documents, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
