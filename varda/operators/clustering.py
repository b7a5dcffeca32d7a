"""Density clustering (DBSCAN) and cluster validity indices.

DBSCAN runs on distinct positions weighted by their multiplicity, so repeated
points never multiply into pairs.  Neighbourhoods come from the grid radius join;
core positions are linked into clusters by connected components computed with the
alternating large-star / small-star rounds of Kiveris et al. (2014), which need
O(log^2 n) rounds instead of one per hop of a long chain.  Every round is
checkpointed to the shared folder, so lineage stays short and a lost executor
recomputes one round only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varda.operators.neighbors import radius_pairs, weighted_positions
from varda.session import checkpointed, ship_package


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    j = oriented.join(m, "u")
    to_m = j.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_m = m.select(F.col("u"), F.col("m").alias("v"))
    return to_m.unionByName(self_m).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node that points to a smaller one has one edge in all, so each component is a star."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))).alias("end"))
    degrees = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.count(F.lit(1)).alias("edges"))
    return degrees.where("up > 0 and edges > 1").agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) where component is the smallest node id of its component.

    ``nodes`` has column ``node``; ``edges`` has columns ``u``, ``v`` (undirected).
    Raises if ``max_rounds`` are not enough.
    """
    e = checkpointed(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v")).distinct())
    rounds = 0
    while not _all_stars(e):
        if rounds == max_rounds:
            raise RuntimeError(f"components have not converged after {max_rounds} rounds")
        e = checkpointed(_small_star(_large_star(e)))
        rounds += 1
    # Now every edge points from a node to its component's minimum.
    parent = e.groupBy("u").agg(F.min("v").alias("root"))
    out = nodes.join(parent, nodes["node"] == parent["u"], "left")
    return out.select("node", F.least(F.coalesce("root", "node"), F.col("node")).alias("component"))


def dbscan(points: DataFrame, pid: str, coords: Sequence[str], eps: float, min_samples: int) -> DataFrame:
    """(pid, cluster, is_core): clusters numbered by their smallest core id, noise -1.

    A point is core with at least ``min_samples`` points within ``eps`` (itself
    included).  A non-core point within ``eps`` of a core joins the smallest such
    cluster number; any other point is noise.
    """
    coords = list(coords)
    pts = points.select(pid, *coords)
    pos = checkpointed(weighted_positions(pts, pid, coords))
    pairs = checkpointed(radius_pairs(pos, coords, eps))
    degree = pairs.groupBy("a").agg(F.sum("m_b").alias("deg"))
    core = degree.where(F.col("deg") >= min_samples).select(F.col("a").alias("node"))
    core = checkpointed(core)
    core_edges = (
        pairs.join(core.withColumnRenamed("node", "a"), "a", "left_semi")
        .join(core.withColumnRenamed("node", "b"), "b", "left_semi")
        .select(F.col("a").alias("u"), F.col("b").alias("v"))
    )
    comp = checkpointed(connected_components(core, core_edges))
    # Cluster number: smallest original id among the core points of the component.
    core_ids = comp.select(F.col("node").alias("_pos_id"), "component")
    pos_core = pos.join(core_ids, "_pos_id")
    # The smallest id at a position is its _pos_id, so component minima are already ids.
    cluster_of_core = pos_core.select("_pos_id", F.col("component").alias("cluster"))
    border = (
        pairs.join(core.withColumnRenamed("node", "b"), "b", "left_semi")
        .join(core.withColumnRenamed("node", "a"), "a", "left_anti")
        .join(cluster_of_core.withColumnRenamed("_pos_id", "b"), "b")
        .groupBy("a")
        .agg(F.min("cluster").alias("cluster"))
        .withColumnRenamed("a", "_pos_id")
    )
    labels = cluster_of_core.withColumn("is_core", F.lit(True)).unionByName(border.withColumn("is_core", F.lit(False)))
    with_pos = pts.join(pos.select("_pos_id", *coords), coords, "left")
    out = with_pos.join(labels, "_pos_id", "left")
    return out.select(
        pid,
        F.coalesce("cluster", F.lit(-1)).cast("bigint").alias("cluster"),
        F.coalesce("is_core", F.lit(False)).alias("is_core"),
    )


def cluster_counts(labels: DataFrame, cluster: str = "cluster") -> DataFrame:
    return labels.agg(
        F.count_distinct(F.when(F.col(cluster) != -1, F.col(cluster))).cast("bigint").alias("n_clusters"),
        F.count(F.when(F.col(cluster) == -1, 1)).cast("bigint").alias("n_noise"),
    )


def cluster_summaries(points: DataFrame, coords: Sequence[str], cluster: str = "cluster") -> list[dict]:
    """Per non-noise cluster: size, centroid, within sum of squares, mean distance to centroid.

    One aggregation by cluster and one pass for the dispersions; the result has one
    row per cluster (the size of a model), so it is collected.
    """
    p = points.where(F.col(cluster) != -1)
    cent = p.groupBy(cluster).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"c_{c}") for c in coords])
    j = p.join(cent, cluster)
    sq = sum((F.pow(F.col(c) - F.col(f"c_{c}"), 2) for c in coords), F.lit(0.0))
    per = j.groupBy(cluster).agg(F.sum(sq).alias("wss"), F.avg(F.sqrt(sq)).alias("s"))
    rows = cent.join(per, cluster).orderBy(cluster).collect()
    return [
        {"cluster": r[cluster], "n": r["n"], "centroid": [r[f"c_{c}"] for c in coords], "wss": r["wss"], "s": r["s"]}
        for r in rows
    ]


def calinski_harabasz(summaries: list[dict]) -> float | None:
    """Between- over within-cluster dispersion times (n - k) / (k - 1); NULL below 2 clusters."""
    k = len(summaries)
    if k < 2:
        return None
    n = sum(s["n"] for s in summaries)
    d = len(summaries[0]["centroid"])
    overall = [sum(s["n"] * s["centroid"][i] for s in summaries) / n for i in range(d)]
    bss = sum(s["n"] * sum((s["centroid"][i] - overall[i]) ** 2 for i in range(d)) for s in summaries)
    wss = sum(s["wss"] for s in summaries)
    if wss == 0:
        return 1.0
    return bss * (n - k) / (wss * (k - 1))


def davies_bouldin(summaries: list[dict]) -> float | None:
    """Mean over clusters of the worst (s_i + s_j) / d_ij; NULL below 2 clusters."""
    k = len(summaries)
    if k < 2:
        return None
    total = 0.0
    for i, a in enumerate(summaries):
        worst = 0.0
        for j, b in enumerate(summaries):
            if i == j:
                continue
            dist = sum((x - y) ** 2 for x, y in zip(a["centroid"], b["centroid"])) ** 0.5
            ratio = (a["s"] + b["s"]) / dist if dist > 0 else 0.0
            worst = max(worst, ratio)
        total += worst
    return total / k


def _block_distance_sums(coords: list[str]):
    """cogroup body: weighted distance sums from each left position to each cluster."""

    def fn(left, right):
        import numpy as np
        import pandas as pd

        if left.empty or right.empty:
            return pd.DataFrame({"pid": [], "other": [], "dist_sum": [], "n": []})
        xl = left[coords].to_numpy(dtype="float64")
        xr = right[coords].to_numpy(dtype="float64")
        wr = right["m"].to_numpy(dtype="float64")
        rc = right["cluster"].to_numpy()
        lid = left["pid"].to_numpy()
        out = []
        for lab in np.unique(rc):
            sel = rc == lab
            for start in range(0, len(xl), 1024):
                part = xl[start:start + 1024]
                d = np.sqrt(((part[:, None, :] - xr[sel][None, :, :]) ** 2).sum(axis=2))
                out.append(pd.DataFrame({
                    "pid": lid[start:start + 1024],
                    "other": np.full(len(part), lab, dtype="int64"),
                    "dist_sum": d @ wr[sel],
                    "n": np.full(len(part), wr[sel].sum(), dtype="float64"),
                }))
        return pd.concat(out, ignore_index=True)

    return fn


def silhouette(points: DataFrame, pid: str, coords: Sequence[str], cluster: str = "cluster", block_rows: int = 2048) -> float | None:
    """Mean silhouette over non-noise points with plain Euclidean distances (exact).

    Points at the same position (always in the same cluster) share one silhouette,
    so the computation runs over distinct positions weighted by their multiplicity:
    its cost is bounded by the number of distinct positions, not of points.  The
    pairwise part is cut into blocks of ``block_rows`` positions; each task takes one
    pair of blocks, computes their distances in NumPy and returns per (position,
    cluster) weighted sums only, so no pair rows are ever materialised.
    """
    coords = list(coords)
    p = points.where(F.col(cluster) != -1).groupBy(F.col(cluster).alias("cluster"), *coords).agg(
        F.count(F.lit(1)).cast("double").alias("m"), F.min(pid).alias("pid")
    )
    p = checkpointed(p)
    ship_package(p.sparkSession)
    n = p.count()
    clusters = p.select("cluster").distinct().count()
    if clusters < 2:
        return None
    blocks = max(1, -(-n // block_rows))
    block = F.pmod(F.xxhash64("pid"), F.lit(blocks))
    left = p.withColumn("bl", block).withColumn("br", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = p.withColumn("br", block).withColumn("bl", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    schema = "pid long, other long, dist_sum double, n double"
    sums = (
        left.groupBy("bl", "br")
        .cogroup(right.groupBy("bl", "br"))
        .applyInPandas(_block_distance_sums(coords), schema)
        .groupBy("pid", "other")
        .agg(F.sum("dist_sum").alias("dist_sum"), F.sum("n").alias("n"))
    )
    own = p.select("pid", F.col("cluster").alias("own"), "m")
    j = sums.join(own, "pid")
    # Within the own cluster the point itself is excluded from the mean (n - 1 others).
    mean_d = F.when(F.col("other") == F.col("own"), F.try_divide(F.col("dist_sum"), F.col("n") - 1)).otherwise(
        F.try_divide(F.col("dist_sum"), F.col("n"))
    )
    per = j.withColumn("mean_d", mean_d).groupBy("pid").agg(
        F.first("m").alias("m"),
        F.max(F.when(F.col("other") == F.col("own"), F.col("mean_d"))).alias("a"),
        F.max(F.when(F.col("other") == F.col("own"), F.col("n"))).alias("n_own"),
        F.min(F.when(F.col("other") != F.col("own"), F.col("mean_d"))).alias("b"),
    )
    s = F.when(F.coalesce(F.col("n_own"), F.lit(0.0)) <= 1, F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))
    )
    row = per.agg(F.sum(s * F.col("m")).alias("s"), F.sum("m").alias("w")).collect()[0]
    return row["s"] / row["w"] if row["w"] else None
