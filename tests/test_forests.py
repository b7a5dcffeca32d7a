import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from varda.operators.forest_growth import Tree, grow

NUMBERS = np.zeros(1, np.int64)


def test_a_tree_may_be_deeper_than_thirty():
    x = np.arange(60.0)[:, None]
    y = np.cumprod(np.full(60, 3.0))  # each cut parts the largest value from the rest
    tree = grow(x, NUMBERS, y[:, None], np.ones(60), 1, np.random.default_rng(0))
    assert tree.depth() > 30
    assert np.allclose(Tree.from_bytes(tree.to_bytes()).predict(x, NUMBERS)[:, 0], y)


def test_first_cut_is_the_best_of_all():
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(size=40), rng.integers(0, 5, 40)])
    y, w = rng.normal(size=40) + x[:, 1] % 2, rng.integers(1, 4, 40)

    def spread(rows):
        mean = np.average(y[rows], weights=w[rows]) if w[rows].sum() else 0
        return (w[rows] * (y[rows] - mean) ** 2).sum()

    ways = [x[:, 0] <= v for v in x[:, 0]] + [np.isin(x[:, 1], [c for c in range(5) if bits >> c & 1]) for bits in range(1, 31)]
    best = min(spread(left) + spread(~left) for left in ways)
    sizes = np.array([0, 5])
    tree = grow(x, sizes, y[:, None], w, 2, rng)
    one = Tree(*(getattr(tree, c).copy() for c in ("feature", "threshold", "left", "value", "weight", "key", "key_left")))
    one.feature[1:] = -1
    row, leaf, _ = one.spread(x, sizes)
    leaf = leaf[np.argsort(row)]
    assert spread(leaf == 1) + spread(leaf == 2) == pytest.approx(best)


@pytest.mark.parametrize("tried", [1, 2, 3])
def test_impure_nodes_split_without_a_gain(tried):
    x, y = np.array([[0.0, 0, 7], [1, 1, 7], [0, 1, 7], [1, 0, 7]]), np.array([0.0, 0, 1, 1])  # exclusive or, and a constant
    tree = grow(x, np.zeros(3, np.int64), np.eye(2)[y.astype(int)], np.ones(4), tried, np.random.default_rng(4))
    assert tree.predict(x, np.zeros(3, np.int64))[:, 1].tolist() == y.tolist()


def test_unseen_categories_go_both_ways():
    x, sizes = np.array([[0.0], [0.0], [1.0], [1.0]]), np.array([2])
    tree = grow(x, sizes, np.array([[0.0], [0.0], [8.0], [8.0]]), np.array([1, 2, 1, 0]), 1, np.random.default_rng(0))
    assert tree.predict(np.array([[0.0], [1.0], [2.0]]), sizes)[:, 0].tolist() == [0.0, 8.0, 2.0]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(2)
    rows = [(i, float(a), float(c)) for i, (a, c) in enumerate(zip(rng.normal(size=3000), rng.integers(0, 6, 3000), strict=True))]
    return spark.createDataFrame(rows, "id long, a double, c double").withColumn("y", F.when(F.col("c") % 2 == 0, F.col("a")).otherwise(-F.col("a")))


def inputs():
    return F.array("a", "c")
