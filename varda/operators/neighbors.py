"""Exact nearest-neighbour and fixed-radius joins as grid equi-joins.

k nearest neighbours (``knn_join``)
    Rows are placed on a grid of side ``r`` over up to three numeric coordinates.
    A query looks at the train rows of its own and adjacent cells; every train row
    within distance ``r`` is among them, because no coordinate can differ by more
    than the full distance.  A query whose k-th candidate lies within ``r`` is
    therefore exact and done.  The others retry with ``r`` doubled, on fewer
    queries each round, until the grid covers the whole range (then every train row
    is a candidate).  Sparse regions widen, dense ones stay narrow, and no fixed cap
    on candidates is needed.  Train rows at an identical position are first cut to
    their k smallest ids (the others can never be chosen), which bounds hot spots.

Fixed radius (``radius_pairs``)
    Cells of side ``eps``; each point probes its 3^g adjacent cells by equi-join
    and the exact distance filter is applied to those candidates only.

Distances are squared Euclidean over numeric columns plus, for one-hot encoded
categorical columns, 0 for equal values, 2 for different known values and 1 when
the query's value was unseen in training (an all-zero block).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varda.session import checkpointed


def squared_distance(numeric: Sequence[str], categorical: Sequence[str] = (), q: str = "q_", t: str = "t_") -> Column:
    total = F.lit(0.0)
    for c in numeric:
        d = F.col(q + c) - F.col(t + c)
        total = total + d * d
    for c in categorical:
        cost = F.when(F.col(q + c).isNull(), F.lit(1.0)).when(F.col(q + c) == F.col(t + c), F.lit(0.0)).otherwise(F.lit(2.0))
        total = total + cost
    return total


def _cells(cols: Sequence[str], r: float, prefix: str) -> list[Column]:
    return [F.floor(F.col(prefix + c) / F.lit(r)).cast("long").alias(f"_c{i}") for i, c in enumerate(cols)]


def _offsets(g: int, reach: int = 1) -> Column:
    combos = list(itertools.product(range(-reach, reach + 1), repeat=g))
    return F.array(*[F.array(*[F.lit(o) for o in combo]) for combo in combos])


def _probe_cells(df: DataFrame, cols: Sequence[str], r: float, prefix: str, reach: int = 1) -> DataFrame:
    g = len(cols)
    staged = df.select("*", *_cells(cols, r, prefix)).withColumn("_off", F.explode(_offsets(g, reach)))
    for i in range(g):
        staged = staged.withColumn(f"_c{i}", F.col(f"_c{i}") + F.get(F.col("_off"), i))
    return staged.drop("_off")


def dedupe_positions(train: DataFrame, tid: str, feats: Sequence[str], k: int) -> DataFrame:
    """Keep at most k rows (smallest ids) per identical feature position."""
    w = Window.partitionBy(*feats).orderBy(tid)
    return train.withColumn("_dup", F.row_number().over(w)).where(F.col("_dup") <= k).drop("_dup")


def knn_join(
    queries: DataFrame,
    train: DataFrame,
    qid: str,
    tid: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    k: int = 5,
    grid: Sequence[str] | None = None,
    exclude_self: bool = False,
    r0: float | None = None,
    match_first: bool = False,
    partition: Sequence[str] = (),
) -> DataFrame:
    """(query id, rank 1..k, neighbour id, distance) with ties broken by smaller neighbour id.

    ``queries`` and ``train`` hold the id and feature columns under the same names;
    categorical columns hold category indexes (train values always known).

    With ``match_first`` the search first looks only among train rows with the same
    categories as the query (an equi-join on them): any row that differs in a
    category is at squared distance 1 or more, so a query whose k-th same-category
    neighbour lies within distance 1 is exact already.  Only the remaining queries
    go through the general search, which keeps wide one-hot designs fast.

    ``partition`` columns are a hard constraint: a query only meets train rows with
    the same values there, so many independent searches (one per fold, say) run in
    the same jobs.
    """
    feats = list(numeric) + list(categorical)
    grid = list(grid or numeric[:3])
    part_cols = [f"_part{i}" for i in range(len(partition))]
    q = queries.select(F.col(qid).alias("_qid"), *[F.col(c).alias(p) for c, p in zip(partition, part_cols)],
                       *[F.col(c).alias("q_" + c) for c in feats])
    t = train.select(F.col(tid).alias("_tid"), *[F.col(c).alias(p) for c, p in zip(partition, part_cols)],
                     *[F.col(c).alias("t_" + c) for c in feats])
    keep = k + 1 if exclude_self else k
    t = checkpointed(dedupe_positions(t, "_tid", part_cols + ["t_" + c for c in feats], keep))
    stats = t.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.min("t_" + c).alias(f"lo{i}") for i, c in enumerate(grid)],
        *[F.max("t_" + c).alias(f"hi{i}") for i, c in enumerate(grid)],
    ).collect()[0]
    n_train = stats["n"]
    if n_train == 0:
        return queries.sparkSession.createDataFrame([], f"{qid} long, rank int, neighbor_id long, distance double")
    qstats = q.agg(
        *[F.min("q_" + c).alias(f"lo{i}") for i, c in enumerate(grid)],
        *[F.max("q_" + c).alias(f"hi{i}") for i, c in enumerate(grid)],
    ).collect()[0]
    span = 0.0
    for i in range(len(grid)):
        lo = min(v for v in (stats[f"lo{i}"], qstats[f"lo{i}"]) if v is not None)
        hi = max(v for v in (stats[f"hi{i}"], qstats[f"hi{i}"]) if v is not None)
        span = max(span, hi - lo)
    r = r0 or max(2.0 * (k / max(n_train, 1)) ** (1.0 / max(len(grid), 1)), 1e-6)
    pending = checkpointed(q)
    results = []
    phase_match = bool(match_first and categorical)
    while True:
        covers_all = r > span and not phase_match
        qc = _probe_cells(pending, grid, r, "q_")
        tc = t.select("*", *_cells(grid, r, "t_"))
        keys = [f"_c{i}" for i in range(len(grid))] + part_cols
        if phase_match:
            known = F.lit(True)
            for c in categorical:
                known = known & F.col("q_" + c).isNotNull()
            qc = qc.where(known)
            for c in categorical:
                qc = qc.withColumn("_k_" + c, F.col("q_" + c))
                tc = tc.withColumn("_k_" + c, F.col("t_" + c))
            keys = keys + ["_k_" + c for c in categorical]
        cand = qc.join(tc, keys).withColumn("_d2", squared_distance(numeric, categorical))
        if exclude_self:
            cand = cand.where(F.col("_qid") != F.col("_tid"))
        # Exact ties in distance can differ in the last bits depending on summation
        # order; ordering by the rounded value lets the smaller id win them reliably.
        w = Window.partitionBy("_qid", *part_cols).orderBy(F.round("_d2", 9), "_tid")
        top = cand.select("_qid", *part_cols, "_tid", "_d2").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        kth = Window.partitionBy("_qid", *part_cols)
        top = top.withColumn("_n", F.count(F.lit(1)).over(kth)).withColumn("_worst", F.max("_d2").over(kth))
        if covers_all:
            done = top
        else:
            bound = min(r * r, 1.0) if phase_match else r * r
            done = top.where((F.col("_n") == k) & (F.col("_worst") <= F.lit(bound)))
        done = checkpointed(done.select("_qid", *part_cols, "rank", "_tid", "_d2"))
        results.append(done)
        if covers_all:
            break
        pending = checkpointed(pending.join(done.select("_qid", *part_cols).distinct(), ["_qid", *part_cols], "left_anti"))
        if pending.isEmpty():
            break
        if phase_match and r >= 1.0:
            phase_match = False
            continue
        r *= 2.0
    out = results[0]
    for extra in results[1:]:
        out = out.unionByName(extra)
    return out.select(
        F.col("_qid").alias(qid),
        *[F.col(p).alias(c) for c, p in zip(partition, part_cols)],
        F.col("rank").cast("int").alias("rank"),
        F.col("_tid").alias("neighbor_id"),
        F.sqrt("_d2").alias("distance"),
    )


def weighted_positions(points: DataFrame, pid: str, coords: Sequence[str]) -> DataFrame:
    """Distinct positions with their multiplicity and smallest id (exact duplicates collapse)."""
    return points.groupBy(*coords).agg(F.count(F.lit(1)).alias("_m"), F.min(pid).alias("_pos_id"))


def radius_pairs(positions: DataFrame, coords: Sequence[str], eps: float, id_col: str = "_pos_id") -> DataFrame:
    """All (a, b) position pairs within ``eps`` (self pairs included), by grid equi-join."""
    a = positions.select(F.col(id_col).alias("a"), *[F.col(c).alias("q_" + c) for c in coords])
    b = positions.select(F.col(id_col).alias("b"), *[F.col(c).alias("t_" + c) for c in coords], F.col("_m").alias("m_b"))
    ac = _probe_cells(a, coords, eps, "q_")
    bc = b.select("*", *_cells(coords, eps, "t_"))
    keys = [f"_c{i}" for i in range(len(coords))]
    cand = ac.join(bc, keys).withColumn("_d2", squared_distance(coords))
    return cand.where(F.col("_d2") <= F.lit(eps * eps)).select("a", "b", "m_b", F.sqrt("_d2").alias("distance"))


def standardize_population(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replaces each column by its z-score with population deviation (zero read as 1)."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).collect()[0]
    out = df
    for i, c in enumerate(cols):
        m, s = row[f"m{i}"], row[f"s{i}"]
        s = 1.0 if (s is None or s == 0.0 or math.isnan(s)) else s
        out = out.withColumn(c, (F.col(c) - F.lit(m if m is not None else 0.0)) / F.lit(s))
    return out
