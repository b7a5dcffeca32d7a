"""Ranked lexical search: the documents that best match each item of a query set, by BM25 in integers.

Documents are reduced to the terms that some item asks for.  A task turns each block of them
into an FP-tree: terms follow their frequency in the corpus, so documents that share their
common terms share a path and lie side by side.  Every node knows the highest count of
each term and the smallest length norm below it, which bound any score there.  An item
walks the tree depth first, best branch first, and skips branches that can't reach its list.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from varda.llm.tokens import slices
from varda.session import ship_package, write_and_reload
from varda.sources.tables import read_table

BEST = 20
BLOCK_TERMS = 3_000_000  # distinct terms of documents held by a task at a time
ITEM_CHARS = 20_000_000  # text of the items that one pass over the documents answers
_LEAF = 64
_CELLS = 5_000_000  # nodes times vocabulary
_NO_ID = np.iinfo(np.int64).max

# Terms are runs of digits, letters and all characters beyond ASCII; only A-Z loses its case.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _vectors(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        lengths, terms, counts = [], [], []
        for text in batch.column("text"):
            words = terms_of(text.as_py())
            found = Counter(map(vocabulary.get, words))
            found.pop(None, None)
            lengths.append(len(words))
            terms.append(list(found))
            counts.append(list(found.values()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
            names=["doc_id", "n", "terms", "counts"],
        )


@dataclass
class _Scoring:
    """What all tasks share: the items and the corpus statistics."""

    weights: np.ndarray  # by term
    ranks: np.ndarray  # 0 for the most frequent term
    documents: int
    terms: int
    items: list[tuple[np.ndarray, np.ndarray]]  # distinct terms and their repeats

    def norm(self, n: np.ndarray) -> np.ndarray:
        return 75 + 25 * n * self.documents // self.terms

    def parts(self, term: np.ndarray, count: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """What each term adds to a score; grows with its count and falls with the norm."""
        return self.weights[term] * (1_000_000_000 * count // np.maximum(1000 * count + 12 * norm, 1))


class _Tree:
    """The FP-tree of a block, cut off where a branch holds few documents."""

    def __init__(self, docs: np.ndarray, n: np.ndarray, size: np.ndarray, term: np.ndarray, count: np.ndarray, scoring: _Scoring) -> None:
        owner = np.repeat(np.arange(len(docs)), size)
        order = np.lexsort((scoring.ranks[term], owner))
        term, count = term[order], count[order]
        start = np.cumsum(size) - size
        path = scoring.ranks[term].astype(">u4").tobytes()
        by_path = np.array(sorted(range(len(docs)), key=lambda i: path[4 * start[i] : 4 * (start[i] + size[i])]))
        self.docs, n, self.size = docs[by_path], n[by_path], size[by_path]
        self.start = np.cumsum(self.size) - self.size
        entry = np.arange(len(term)) - np.repeat(self.start, self.size) + np.repeat(start[by_path], self.size)
        self.term, count = term[entry], count[entry]
        norm = scoring.norm(n)
        owner = np.repeat(np.arange(len(docs)), self.size)
        self.parts = scoring.parts(self.term, count, norm[owner])

        vocabulary = len(scoring.weights)
        self._grow(max(_LEAF, 2 * len(docs) * vocabulary // _CELLS))
        nodes = len(self.span)
        top_counts = np.zeros((nodes, vocabulary), np.int64)
        least_norm = np.full(nodes, _NO_ID)
        leaf = np.zeros(len(docs), np.int64)
        for node, (low, high) in enumerate(self.span):
            if not self.children[node]:
                leaf[low:high] = node
        np.maximum.at(top_counts, (leaf[owner], self.term), count)
        np.minimum.at(least_norm, leaf, norm)
        for node in reversed(range(nodes)):  # children come after their parent
            if self.children[node]:
                top_counts[node] = top_counts[self.children[node]].max(axis=0)
                least_norm[node] = least_norm[self.children[node]].min()
        self.bounds = scoring.parts(np.arange(vocabulary)[None, :], top_counts, least_norm[:, None])

    def _shared(self, low: int, high: int) -> int:
        """How many terms the paths of documents low to high - 1 have in common."""
        first, last = (self.term[self.start[i] : self.start[i] + self.size[i]] for i in (low, high - 1))
        common = min(len(first), len(last))
        differ = np.flatnonzero(first[:common] != last[:common])
        return int(differ[0]) if len(differ) else common

    def _grow(self, leaf_size: int) -> None:
        """Branches as spans of documents; small neighbours share a leaf."""
        self.span, self.children = [(0, len(self.docs))], [[]]
        node = 0
        while node < len(self.span):
            low, high = self.span[node]
            if high - low > leaf_size:
                at = self._shared(low, high)
                some = np.arange(low, high)
                longer = self.size[some] > at
                step = np.full(len(some), -1)
                step[longer] = self.term[self.start[some[longer]] + at]
                cuts = [low, *(low + 1 + np.flatnonzero(np.diff(step))).tolist(), high]
                if len(cuts) == 2:  # equal paths
                    cuts = [*range(low, high, leaf_size), high]
                begin = low
                for a, b in zip(cuts[1:], [*cuts[2:], high + leaf_size + 1], strict=True):
                    if b - begin > leaf_size:
                        self.children[node].append(len(self.span))
                        self.span.append((begin, a))
                        self.children.append([])
                        begin = a
            node += 1

    def search(self, terms: np.ndarray, repeats: np.ndarray, asked: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``best`` (scores, docs) so far, bettered by this block; ``asked`` holds the repeats by term."""
        bounds = self.bounds[:, terms] @ repeats
        stack = [0]
        while stack:
            node = stack.pop()
            least = best[0][-1] if len(best[0]) == k else 1
            if bounds[node] < least:
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bounds.__getitem__)
                continue
            low, high = self.span[node]
            a, b = self.start[low], self.start[high - 1] + self.size[high - 1]
            scores = np.add.reduceat(self.parts[a:b] * asked[self.term[a:b]], self.start[low:high] - a)
            good = np.flatnonzero(scores >= least)
            if len(good):
                scores, docs = np.append(best[0], scores[good]), np.append(best[1], self.docs[low:high][good])
                order = np.lexsort((docs, -scores))[:k]
                best = scores[order], docs[order]
        return best


def _trees(batches: Iterator[pa.RecordBatch], scoring: _Scoring, block_terms: int) -> Iterator[_Tree]:
    held, size = [], 0

    def tree() -> _Tree:
        columns = [np.concatenate(c) for c in zip(*held, strict=True)]
        return _Tree(*columns, scoring)

    for batch in batches:
        batch = batch.filter(pc.greater(pc.list_value_length(batch.column("terms")), 0))
        if batch.num_rows:
            terms, counts = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            lengths = pc.list_value_length(batch.column("terms")).to_numpy().astype(np.int64)
            held.append((batch.column("doc").to_numpy(), batch.column("n").to_numpy(), lengths, terms, counts))
            size += len(terms)
        if size >= block_terms:
            yield tree()
            held, size = [], 0
    if held:
        yield tree()


def _search(batches: Iterator[pa.RecordBatch], scoring: _Scoring, k: int, block_terms: int) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for each item."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(scoring.items)
    asked = np.zeros(len(scoring.weights), np.int64)
    for tree in _trees(batches, scoring, block_terms):
        for i, (terms, repeats) in enumerate(scoring.items):
            asked[terms] = repeats
            best[i] = tree.search(terms, repeats, asked, best[i], k)
            asked[terms] = 0
    for i, (scores, docs) in enumerate(best):
        if len(scores):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(scores), i)), pa.array(docs), pa.array(scores)], names=["item", "doc", "score"])


def _rank_for(documents: DataFrame, items: list[Row], k: int, block_terms: int) -> DataFrame:
    """The answers to ``items``, which are few enough for every task to hold."""
    spark = documents.sparkSession
    asked = [Counter(terms_of(row["text"])) for row in items]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for terms in asked for t in terms))}
    words = spark.sparkContext.broadcast(vocabulary)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ddl = "doc_id long, n long, terms array<int>, counts array<long>"
    vectors = write_and_reload(texts.mapInArrow(lambda b: _vectors(b, words.value), ddl), spark, "term-vectors")

    total = vectors.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held_by = np.zeros(len(vocabulary), np.int64)  # no longer than the vocabulary of these items
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = n
    shared = spark.sparkContext.broadcast(
        _Scoring(
            np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64),
            np.argsort(np.argsort(-held_by, kind="stable")),
            total.documents,
            total.terms,
            [(np.array([vocabulary[t] for t in terms], np.int64), np.array(list(terms.values()), np.int64)) for terms in asked],
        )
    )
    found = vectors.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), "n", "terms", "counts").mapInArrow(
        lambda b: _search(b, shared.value, k, block_terms), "item long, doc long, score long"
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ids = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(items)], "item long, item_id long")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(ids, "item").select("item_id", "rank", F.when(F.col("doc") != _NO_ID, F.col("doc")).alias("doc_id"), "score")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = BEST, item_chars: int = ITEM_CHARS, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` best ``documents`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score (above 0), equal scores in order of
    doc_id.  A null or empty text has no terms: such a document is never found, such an item
    finds nothing.  Every row of ``documents`` is a document of its own, also where it
    repeats another; one without a doc_id comes last among equal scores.  Items repeated
    in full are one item; items that share an id but not the text are ranked one by one.
    Empty tables give no rows.  Other columns are ignored.  Items of more than
    ``item_chars`` characters in all are answered in several passes over the documents.
    """
    spark = documents.sparkSession
    ship_package(spark)
    asked = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    passes = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // item_chars + 1
    dealt = [asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect() for i in range(passes)]
    answers = [_rank_for(documents, some, k, block_terms) for some in dealt if some]
    if not answers:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    out = answers[0]
    for more in answers[1:]:
        out = out.unionByName(more)
    return out


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents most like each benchmark item, to find where its text may have leaked from."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
