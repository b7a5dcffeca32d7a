import math

from pyspark.sql import functions as F

from varda.operators import splits as S


def test_holdout_exact_and_partition_independent(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "rid")
    a = {r["rid"]: r["split"] for r in S.holdout_split(df, "rid", 0.2, 42).collect()}
    b = {r["rid"]: r["split"] for r in S.holdout_split(df.repartition(7).orderBy(F.rand(1)), "rid", 0.2, 42).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(0.2 * 1000)


def test_stratified_quotas():
    assert S.stratified_quotas({"a": 7, "b": 3}, 0.2) == {"a": 1, "b": 1}
    q = S.stratified_quotas({"x": 751, "y": 249}, 0.2)
    assert sum(q.values()) == 200 and q["x"] in (150, 151)


def test_stratified_split_keeps_shares(spark):
    df = spark.range(0, 999).select(F.col("id").alias("rid"), F.when(F.col("id") % 4 == 0, "pos").otherwise("neg").alias("label"))
    out = S.stratified_split(df, "rid", "label", 0.2, 42).groupBy("label", "split").count().collect()
    counts = {(r["label"], r["split"]): r["count"] for r in out}
    assert counts[("pos", "test")] + counts[("neg", "test")] == math.ceil(0.2 * 999)
    assert abs(counts[("pos", "test")] - 0.2 * 250) <= 1


def test_split_keeps_rows_without_label_in_any_number_of_ranges(spark, monkeypatch):
    df = spark.range(0, 300).select(F.col("id").alias("rid"), F.when(F.col("id") % 3 > 0, "pos").alias("label"))
    one = {r["rid"]: r["split"] for r in S.stratified_split(df, "rid", "label").collect()}
    monkeypatch.setattr(S, "ROWS_PER_SORT", 20)
    many = {r["rid"]: r["split"] for r in S.stratified_split(df, "rid", "label").collect()}
    assert one == many and len(one) == 300
    assert sum(split == "test" for rid, split in one.items() if rid % 3 == 0) == 20


def test_folds_cover_each_row_once_per_repeat(spark):
    df = spark.range(0, 103).withColumnRenamed("id", "rid")
    folds = S.assign_folds(df, "rid", 5, 5, 42)
    assert folds.groupBy("rid", "repeat").count().where("count != 1").count() == 0
    sizes = folds.groupBy("repeat", "fold").count().collect()
    assert max(r["count"] for r in sizes) - min(r["count"] for r in sizes) <= 1
    first = {r["rid"]: r["fold"] for r in folds.where("repeat = 1").collect()}
    second = {r["rid"]: r["fold"] for r in folds.where("repeat = 2").collect()}
    assert first != second
