from pyspark.sql import functions as F

from varda.operators import clustering as CL
from varda.operators.series import lag_difference, lags, rolling_mean
from varda.sources.synthetic import make_blobs, make_moons


def test_generators_ignore_partitioning(spark):
    a = make_blobs(spark, 600, [[0, 0], [5, 5], [0, 5], [5, 0]], [0.6, 0.5, 0.6, 0.55]).orderBy("id").collect()
    b = make_blobs(spark, 600, [[0, 0], [5, 5], [0, 5], [5, 0]], [0.6, 0.5, 0.6, 0.55]).repartition(5).orderBy("id").collect()
    assert a == b
    means = make_blobs(spark, 4000, [[0, 0], [5, 5]], [0.5, 0.5]).groupBy("label").agg(F.avg("x0"), F.stddev("x0")).collect()
    for r in means:
        assert abs(r[1] - (0 if r["label"] == 0 else 5)) < 0.05 and abs(r[2] - 0.5) < 0.05


def test_dbscan_separates_the_moons(spark):
    moons = make_moons(spark, 800, 0.05)
    labels = CL.dbscan(moons, "id", ["x0", "x1"], 0.25, 5).join(moons.select("id", "label"), "id")
    clusters = labels.where("cluster != -1").groupBy("cluster").agg(F.count_distinct("label").alias("k")).collect()
    assert len(clusters) == 2 and all(r["k"] == 1 for r in clusters)


def test_series_helpers(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([10.0, 12.0, 17.0, 13.0, 18.0])], "k long, t int, v double")
    out = lag_difference(rolling_mean(lags(df, ["k"], "t", "v", [1, 2]), ["k"], "t", "v", 3), ["k"], "t", "v", 3).orderBy("t").collect()
    assert [r["v_mean3"] for r in out] == [None, None, 13.0, 14.0, 16.0]
    assert [r["v_diff3"] for r in out] == [None, None, None, 3.0, 6.0]
    assert [r["v_lag2"] for r in out] == [None, None, 10.0, 12.0, 17.0]
