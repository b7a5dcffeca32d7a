import numpy as np
import pytest

from varda.operators import clustering as CL
from varda.operators.neighbors import knn_join, radius_pairs, weighted_positions


def _points(spark, xy, ids=None):
    ids = ids or list(range(1, len(xy) + 1))
    return spark.createDataFrame([(int(i), float(a), float(b)) for i, (a, b) in zip(ids, xy)], "id long, x double, y double")


def test_knn_matches_brute_force_with_duplicates(spark):
    rng = np.random.RandomState(3)
    train = np.round(rng.normal(size=(300, 2)), 1)
    train[:60] = train[0]  # a hot spot: many rows at one position
    queries = np.round(rng.normal(size=(40, 2)) * 1.5, 1)
    t = _points(spark, train.tolist())
    q = _points(spark, queries.tolist(), ids=list(range(1001, 1041)))
    got = {}
    for r in knn_join(q, t, "id", "id", ["x", "y"], k=5).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["neighbor_id"]))
    ids = np.arange(1, 301)
    for i, p in enumerate(queries):
        d2 = np.round(((train - p) ** 2).sum(1), 9)
        order = np.lexsort((ids, d2))[:5]
        assert [n for _, n in sorted(got[1001 + i])] == [int(ids[j]) for j in order]


def test_knn_partitions_are_independent(spark):
    rows = [(1, g, float(x), 0.0) for g in (1, 2) for x in range(5)]
    df = spark.createDataFrame([(g * 10 + int(x), g, x, y) for _, g, x, y in rows], "id long, g long, x double, y double")
    out = knn_join(df, df, "id", "id", ["x", "y"], k=2, exclude_self=True, partition=["g"]).collect()
    assert all((r["neighbor_id"] // 10) == r["g"] for r in out)


def test_radius_pairs_counts(spark):
    xy = [(0, 0), (0.2, 0), (0.2, 0), (1, 1)]
    pts = _points(spark, xy)
    pos = weighted_positions(pts, "id", ["x", "y"])
    pairs = radius_pairs(pos, ["x", "y"], 0.25)
    deg = {r["a"]: r["n"] for r in pairs.groupBy("a").agg({"m_b": "sum"}).withColumnRenamed("sum(m_b)", "n").collect()}
    assert deg == {1: 3, 2: 3, 4: 1}


def test_dbscan_line_example(spark):
    pts = _points(spark, [(0, 0), (1, 0), (2, 0), (10, 0)])
    out = {r["id"]: (r["cluster"], r["is_core"]) for r in CL.dbscan(pts, "id", ["x", "y"], 1.0, 3).collect()}
    assert out == {1: (2, False), 2: (2, True), 3: (2, False), 4: (-1, False)}


def test_dbscan_chain_is_one_cluster(spark):
    xy = [(i * 0.5, 0) for i in range(40)] + [(100, 100)]
    pts = _points(spark, xy)
    out = CL.dbscan(pts, "id", ["x", "y"], 0.6, 2).collect()
    clusters = {r["cluster"] for r in out if r["cluster"] != -1}
    assert clusters == {1}


def test_connected_components(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "node long")
    edges = spark.createDataFrame([(5, 3), (3, 8), (8, 1), (2, 6)], "u long, v long")
    comp = {r["node"]: r["component"] for r in CL.connected_components(nodes, edges).collect()}
    assert comp == {1: 1, 3: 1, 5: 1, 8: 1, 2: 2, 6: 2, 4: 4, 7: 7}


def test_validity_indices_example(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0, 1), (2, 2.0, 0.0, 1), (3, 10.0, 0.0, 2), (4, 12.0, 0.0, 2)],
                                "id long, x double, y double, cluster long")
    summaries = CL.cluster_summaries(pts, ["x", "y"])
    assert CL.calinski_harabasz(summaries) == pytest.approx(50.0)
    assert CL.davies_bouldin(summaries) == pytest.approx(0.2)
    assert CL.silhouette(pts, "id", ["x", "y"]) == pytest.approx(79 / 99)


def test_silhouette_with_repeated_points_matches_numpy(spark):
    rng = np.random.RandomState(9)
    a = np.round(rng.normal(0, 0.3, size=(40, 2)), 1)
    b = np.round(rng.normal(3, 0.3, size=(30, 2)), 1)
    x = np.vstack([a, a[:10], b])  # ten points repeated exactly
    labels = np.array([1] * 50 + [2] * 30)
    rows = [(i + 1, float(p[0]), float(p[1]), int(c)) for i, (p, c) in enumerate(zip(x, labels))]
    df = spark.createDataFrame(rows, "id long, x double, y double, cluster long")
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(2))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        a_i = d[i, own].sum() / (own.sum() - 1)
        b_i = d[i, ~own].mean()
        s.append((b_i - a_i) / max(a_i, b_i))
    assert CL.silhouette(df, "id", ["x", "y"], block_rows=16) == pytest.approx(np.mean(s), abs=1e-12)
