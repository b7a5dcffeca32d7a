"""Exact nearest vectors by inner product, for a stated set of query vectors.

Vectors become blocks: term-major integer matrices, in which row t is the weighted posting
list of component t.  Every block meets every block of queries once.  A query scatters its
terms one at a time into a dense score array over the block, a partition selection keeps
the block's best, and a window merges the blocks' lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varda.session import ship_package, write_and_reload
from varda.sources.tables import read_table


def _blocks(vectors: DataFrame, scale: int, rows: int) -> DataFrame:
    """(terms, ids, postings): blocks of at most ``rows`` vectors in ascending id order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                some = batch.slice(at, rows)
                ids = some.column("vec_id").to_numpy()
                lists = some.column("vector")
                bounds = lists.offsets.to_numpy()
                values = lists.values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]]
                size = np.diff(bounds)
                terms = int(size.max())
                dense = np.zeros((terms, len(ids)), np.int64)
                owner = np.repeat(np.arange(len(ids)), size)
                dense[np.arange(len(values)) - np.repeat(bounds[:-1] - bounds[0], size), owner] = np.floor(scale * values)
                order = np.argsort(ids, kind="stable")
                yield pa.RecordBatch.from_pydict(
                    {"terms": [terms], "ids": [ids[order].tobytes()], "postings": [dense[:, order].tobytes()]},
                    schema=pa.schema([("terms", pa.int32()), ("ids", pa.binary()), ("postings", pa.binary())]),
                )

    return vectors.mapInArrow(pack, "terms int, ids binary, postings binary")


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; of equal scores at the edge, the first ones."""
    if len(scores) <= k:
        return np.arange(len(scores))
    edge = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > edge)
    return np.concatenate([above, np.flatnonzero(scores == edge)[: k - len(above)]])


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
        ids, queries = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
        postings = np.frombuffer(row["postings"], np.int64).reshape(row["terms"], -1)
        weights = np.frombuffer(row["query_postings"], np.int64).reshape(row["query_terms"], -1).T
        found: list[tuple[np.ndarray, ...]] = []
        weighted = np.empty(len(ids), np.int64)
        for query, terms in zip(queries, weights, strict=True):
            scores = np.zeros(len(ids), np.int64)
            for t in np.flatnonzero(terms[: len(postings)]):
                np.multiply(postings[t], terms[t], out=weighted)
                scores += weighted
            others = np.flatnonzero(ids != query)
            best = others[_best(scores[others], k)]
            found.append((np.full(len(best), query), ids[best], scores[best]))
        columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, block_rows: int = 4096, query_rows: int = 1024
) -> DataFrame:
    """The ``k`` best vectors for each query in ``vectors`` (vec_id, embedding), the query's own id left out.

    Components become floor(scale * x), scores are exact 64-bit inner products, and equal
    scores go to the smaller vec_id.  Returns query_id, rank (from 1), vec_id, score; fewer
    than ``k`` rows if there are fewer candidates.  Null vectors, and vectors with null or
    non-finite components, take no part, nor do rows without an id; of vectors of unequal
    length the common components count; all-zero vectors score 0.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    x = F.col("embedding").cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & ~odd & (F.size(x) > 0))
    chosen = usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), x.alias("vector"), is_query.alias("is_query"))
    blocks = write_and_reload(_blocks(chosen.drop("is_query"), scale, block_rows), spark, "vector-blocks")
    queries = _blocks(chosen.where("is_query").drop("is_query"), scale, query_rows)
    # Each block of vectors has one lane, and each block of queries is sent down every lane once.
    lanes = max(1, blocks.count())
    dealt = blocks.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    sent = queries.toDF("query_terms", "query_ids", "query_postings").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)).cast("array<long>"))
    )
    pairs = dealt.join(sent, "lane").drop("lane")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(lambda b: _search(b, k), "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors for every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)
