"""Mixing sources to target weights, in blocks of equal numbers of words.

Every source gets a target from its weight, and a whole number of blocks by Sainte-Laguë
apportionment.  A source's documents are spread over shards by a seeded hash, and its
blocks are apportioned to the shards in turn.  Within a shard the documents stand in
seeded order; the mix takes the shard's blocks from the start, around again if it needs
more than the shard holds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varda.session import ship_package, write_and_reload
from varda.sources.tables import read_table

REPEATS = 3


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def target_sizes(sizes: np.ndarray, weights: np.ndarray, repeats: int = REPEATS) -> np.ndarray:
    """Share the sum of ``sizes`` by weight; no target exceeds ``repeats`` times its size."""
    limits = repeats * sizes.astype(float)
    targets = np.zeros(len(sizes))
    open_ = limits > 0
    while open_.any():
        shares = weights * open_ * (sizes.sum() - targets[~open_].sum()) / (weights * open_).sum()
        over = open_ & (shares > limits)
        if not over.any():
            return np.where(open_, shares, targets)
        targets[over] = limits[over]
        open_ &= ~over
    return targets


def sainte_lague(weights: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Give out ``seats`` one by one to the highest quotient weight / (2 * seats held + 1).

    Nobody gets more than ``limits``.  All seats above a common quotient are given at once;
    the few at that quotient then follow in order.
    """
    seats = min(int(seats), int(limits[weights > 0].sum()))
    if seats <= 0:
        return np.zeros(len(weights), np.int64)

    def held(quotient: float) -> np.ndarray:
        return np.minimum(limits, np.floor(weights / quotient / 2 + 0.5)).astype(np.int64)

    high, low = 2.0 * weights.max() + 1, weights[weights > 0].min() / (4.0 * seats + 4)
    for _ in range(200):
        middle = (high * low) ** 0.5
        high, low = (middle, low) if held(middle).sum() <= seats else (high, middle)
    quotas = held(high)
    while left := seats - int(quotas.sum()):
        quotients = np.where(quotas < limits, weights / (2 * quotas + 1), -1)
        first = np.argsort(-quotients, kind="stable")[:left]
        quotas[first] += quotients[first] > 0
    return quotas


def mix_sources(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 0, block_words: int = 2048, draw: str = "doc_id") -> DataFrame:
    """How much of each document of ``documents`` (doc_id, text, source) a mix takes.

    Returns doc_id, size, source_size, target, taken, copies and words: ``copies`` whole
    repeats of the document and its first ``words`` words once more.  The sources in code
    point order, null last, have the ``weights`` in turn, and together the size of the whole
    corpus; a source repeats at most three times, and what it can't fill goes to the others.
    Blocks have ``block_words`` words, fewer where a hundredth of the smallest target is less.
    Texts without words are never taken; rows that repeat a doc_id are documents of their
    own; an empty table gives no rows.  The same rows and seed give the same mix: the whole
    numbers in column ``draw``, hashed with the seed, spread and order the documents.

    One row for each source is gathered to set the targets.
    """
    spark = documents.sparkSession
    ship_package(spark)
    sizes = write_and_reload(
        documents.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
            word_count(F.col("text")).alias("size"), F.col(draw).cast("bigint").alias("draw"),
        ),
        spark, "sizes",
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    total = np.array([r["size"] for r in sources], np.int64)
    wanted = np.array([weights[i % len(weights)] for i in range(len(sources))], float)
    targets = target_sizes(total, wanted)
    smallest = min(targets[targets > 0], default=1)
    block = int(max(1, min(block_words, smallest // 100)))
    blocks = sainte_lague(targets, round(targets.sum() / block), -(-REPEATS * total // block))
    plan = spark.createDataFrame(
        [
            (i, r["source"], int(total[i]), float(targets[i]), int(blocks[i]), int(np.ceil(r["documents"] ** 0.5)))
            for i, r in enumerate(sources)
        ],
        "place int, source string, source_size long, target double, blocks long, shards long",
    )
    dealt = sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).select(
        "doc_id", "size", "source_size", "target", "blocks", "place",
        F.xxhash64(F.lit(seed), "draw").alias("key"),
        F.pmod(F.xxhash64("draw", F.lit(seed)), "shards").alias("shard"),
    )

    def apportion(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        held = shards["held"].to_numpy()
        quotas = sainte_lague(held.astype(float), shards["blocks"].iloc[0], -(-REPEATS * held // block))
        return shards[["place", "shard", "held"]].assign(take=np.minimum(quotas * block, REPEATS * held))

    quotas = (
        dealt.groupBy("place", "shard").agg(F.sum("size").alias("held"), F.first("blocks").alias("blocks"))
        .groupBy("place").applyInPandas(apportion, "place int, shard long, held long, take long")
    )
    before = Window.partitionBy("place", "shard").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    placed = dealt.withColumn("start", start).join(quotas, ["place", "shard"])
    copies = F.when(F.col("held") > 0, F.expr("take div held")).otherwise(0)
    words = F.greatest(F.lit(0), F.least("size", F.col("take") - copies * F.col("held") - F.col("start")))
    return placed.select("doc_id", "size", "source_size", "target", copies.alias("copies"), words.cast("bigint").alias("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("words")).alias("taken"), "copies", "words"
    )


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents, with weights 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
