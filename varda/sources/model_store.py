"""Model store: fitted models kept as tables together with their ordered feature list.

Models whose parameters are rows (tree nodes, coefficients) are written as Parquet
with the feature names beside them, through Spark, so the store works on any
shared file system the cluster uses.  Reloading gives the same rows, hence the
same predictions.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession


def save_table_model(params: DataFrame, features: list[str], path: str) -> None:
    params.write.mode("overwrite").parquet(os.path.join(path, "params"))
    meta = params.sparkSession.createDataFrame([(json.dumps({"features": list(features)}),)], "value string")
    meta.coalesce(1).write.mode("overwrite").text(os.path.join(path, "meta"))


def load_table_model(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    params = spark.read.parquet(os.path.join(path, "params"))
    meta = spark.read.text(os.path.join(path, "meta")).collect()[0]["value"]
    return params, json.loads(meta)["features"]
