import numpy as np
import pytest

from varda.operators import profile as prof


def test_exact_quantiles_match_numpy_with_hot_value(spark):
    rng = np.random.RandomState(0)
    values = np.concatenate([rng.normal(size=700), np.full(400, 3.25)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = prof.describe_columns(df, ["v"], "column_name").collect()[0]
    for name, p in (("q25", 25), ("q50", 50), ("q75", 75)):
        assert got[name] == pytest.approx(np.percentile(values, p))
    assert got["n"] == len(values)


def test_exact_quantiles_with_one_value_in_nearly_all_rows(spark):
    values = np.concatenate([np.zeros(1900), np.linspace(-1, 1, 100)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    probs = [0.0, 0.02, 0.5, 0.97, 0.98, 1.0]
    got = prof.exact_quantiles(df, ["v"], probs).collect()[0]
    assert [got[f"q{i}"] for i in range(len(probs))] == pytest.approx(list(np.quantile(values, probs)))


def test_correlations_symmetric_and_null_for_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0), (None, 1.0, 5.0)], "a double, b double, c double")
    r = {(x["column_a"], x["column_b"]): x["r"] for x in prof.correlation_long(df, ["a", "b", "c"], "column_a", "column_b").collect()}
    assert r[("a", "b")] == r[("b", "a")]
    assert r[("a", "a")] == 1.0
    assert r[("a", "c")] is None
    assert r[("a", "b")] == pytest.approx(round(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1], 3))


def test_nullify_and_drop_incomplete(spark):
    df = spark.createDataFrame([("?", " ?", float("inf"), 1.0), ("a", "b", float("nan"), None), ("a", "b", 1.0, 2.0)],
                               "s string, t string, x double, y double")
    out = prof.nullify(df, ["?"]).collect()
    assert out[0]["s"] is None and out[0]["t"] == " ?" and out[0]["x"] is None and out[1]["x"] is None
    assert prof.drop_incomplete(df).count() == 2


def test_detect_target_and_roles(spark):
    df = spark.createDataFrame([(1, "x", ">50K"), (2, "y", "<=50K")], "id int, a string, outcome string")
    assert prof.detect_target(df, ["label"], [">50k", "k"]) == ("outcome", "values")
    assert prof.detect_target(df, ["OUTCOME"], ["k"]) == ("outcome", "name")
    roles = prof.column_roles(df.schema, "outcome", ["id", "missing"])
    assert [r[2] for r in roles] == ["dropped", "categorical", "target"]
    with pytest.raises(ValueError):
        prof.column_roles(df.schema, "price")
    with pytest.raises(ValueError):
        prof.clean_names(["A ", "a"])
    assert prof.pick_by_keywords([" Annual Income (k$)", "Spending Score (1-100)"], ["spending"], ["score"]) == "Spending Score (1-100)"
