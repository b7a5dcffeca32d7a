"""Seeded splits with exact sizes: holdout, stratified holdout and repeated k-fold.

Randomness is a 64-bit hash of (seed, row id), so a split depends only on the seed
and the ids, never on partitioning or row order.  Exact sizes need a rank over the
whole table; it is computed without an unpartitioned window: rows go to ordered
hash-range buckets, are ranked inside their bucket in parallel, and the bucket's
starting offset (a cumulative count over a small table) is added.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varda.functions.numeric import hash_order

_TWO63 = float(2**63)
ROWS_PER_SORT = 250_000  # aimed at, in each hash range that one task ranks


def hash_bucket(h: Column, n_buckets: int) -> Column:
    """Bucket 0..n-1 of a signed 64-bit hash; buckets are contiguous, ordered hash ranges."""
    return F.least(
        F.floor((h.cast("double") + F.lit(_TWO63)) / F.lit(2 * _TWO63) * F.lit(n_buckets)).cast("int"),
        F.lit(n_buckets - 1),
    )


def rank_by_hash(
    df: DataFrame, h: Column, id_col: str, group_cols: Sequence[str] = (), rows: int | None = None
) -> DataFrame:
    """Adds ``_h`` and ``_rank`` (1-based position by (hash, id) within each group).

    The number of hash ranges grows with ``rows`` (counted here if not given); ranks do not depend on it.
    """
    groups = list(group_cols)
    n_buckets = max(1, math.ceil((df.count() if rows is None else rows) / ROWS_PER_SORT))
    staged = df.withColumn("_h", h).withColumn("_bucket", hash_bucket(F.col("_h"), n_buckets))
    local = Window.partitionBy(*groups, "_bucket").orderBy("_h", id_col)
    staged = staged.withColumn("_local", F.row_number().over(local))
    counts = staged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    keys = [*groups, "_bucket"]
    offsets = offsets.select(*(F.col(c).alias(f"_of_{i}") for i, c in enumerate(keys)), "_offset")
    same = [F.col(c).eqNullSafe(F.col(f"_of_{i}")) for i, c in enumerate(keys)]  # a missing group is a group
    out = staged.join(offsets, same).withColumn("_rank", F.col("_offset") + F.col("_local"))
    return out.drop("_bucket", "_local", "_offset", *(f"_of_{i}" for i in range(len(keys))))


def holdout_split(df: DataFrame, id_col: str, test_frac: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: exactly ceil(test_frac * n) rows are 'test', chosen by seeded hash."""
    n = df.count()
    k = math.ceil(test_frac * n - 1e-9)
    ranked = rank_by_hash(df, hash_order(seed, F.col(id_col)), id_col, rows=n)
    out = ranked.withColumn("split", F.when(F.col("_rank") <= k, F.lit("test")).otherwise(F.lit("train")))
    return out.drop("_h", "_rank")


def stratified_quotas(class_counts: dict, test_frac: float) -> dict:
    """Test rows per class: floor shares, the remainder to the largest fractional parts.

    Ties in the fractional part go to the class that sorts first.
    """
    n = sum(class_counts.values())
    total = math.ceil(test_frac * n - 1e-9)
    quotas = {c: math.floor(test_frac * m + 1e-9) for c, m in class_counts.items()}
    rest = total - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-(test_frac * class_counts[c] - quotas[c]), str(c)))
    for c in order[: max(rest, 0)]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, id_col: str, label: str, test_frac: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` keeping each class's share; class counts are collected (one row per class)."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = stratified_quotas(counts, test_frac)
    q = df.sparkSession.createDataFrame([(k, int(v)) for k, v in quotas.items()], f"{label} string, _quota bigint")
    ranked = rank_by_hash(df, hash_order(seed, F.col(id_col)), id_col, [label], sum(counts.values()))
    out = ranked.join(F.broadcast(q), ranked[label].eqNullSafe(q[label]), "left").drop(q[label])
    out = out.withColumn("split", F.when(F.col("_rank") <= F.col("_quota"), F.lit("test")).otherwise(F.lit("train")))
    return out.drop("_h", "_rank", "_quota")


def assign_folds(df: DataFrame, id_col: str, k: int = 5, repeats: int = 5, seed: int = 42) -> DataFrame:
    """One row per (row, repeat) with ``fold`` in 0..k-1; fold sizes differ by at most one."""
    rep = df.select(id_col, F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat"))
    ranked = rank_by_hash(rep, hash_order(seed, F.col("repeat"), F.col(id_col)), id_col, ["repeat"])
    return ranked.select(
        id_col, F.col("repeat").cast("int").alias("repeat"), ((F.col("_rank") - 1) % k).cast("int").alias("fold")
    )
