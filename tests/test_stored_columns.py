"""Jobs work on the columns that a file has, and refuse files that lack what they need."""

import pytest

from varda.operators.clustering import connected_components
from varda.plans import tabular
from varda.sources.tables import SCHEMAS, read_table


def write(spark, folder, table, columns):
    spark.createDataFrame([("1",) * len(columns)], columns).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_stored_schemas_are_the_expected_ones(spark, tables_dir):
    for name, schema in SCHEMAS.items():
        stored = read_table(spark, tables_dir, name).schema
        assert [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in schema], name


def test_names_are_those_of_the_file(spark, tmp_path):
    folder = write(spark, tmp_path, "shopper_profiles", ["customer_id", " Annual Income (k$)", "Spending Score (1-100)"])
    assert [r.original for r in tabular.clean_column_names(spark, folder).collect()][1] == " Annual Income (k$)"
    assert tabular.select_by_keywords(spark, folder).collect()[0].income == 1.0


def test_shoppers_without_matching_columns_are_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        tabular.select_by_keywords(spark, write(spark, tmp_path, "shopper_profiles", ["customer_id", "age"]))


def test_listings_without_a_price_are_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        tabular.column_roles(spark, write(spark, tmp_path, "car_listings", ["car_id", "carname"]))


def test_unfinished_components_raise(spark):
    chain = spark.range(200).selectExpr("id as u", "id + 1 as v")
    with pytest.raises(RuntimeError, match="converged"):
        connected_components(spark.range(201).toDF("node"), chain, max_rounds=1)
