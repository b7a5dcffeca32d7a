"""Tabular preparation jobs: profiling, sentinels, imputation, scaling, encoding, splits.

Each job reads one raw table from the given folder.  Statistics are learned on
training rows only and then applied to every row, so test rows never influence a
fitted value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varda.functions.numeric import finite_or_null
from varda.operators import preprocess as P
from varda.operators import profile as prof
from varda.operators import splits as S
from varda.sources.tables import read_table

SEED = 42
# Rows before this instant are the training part of the time-split tables.
TRAIN_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

INCOME_ID, INCOME_LABEL = "record_id", "income"
INCOME_NUMERIC = ["age", "fnlwgt", "educational_num", "capital_gain", "capital_loss", "hours_per_week"]
INCOME_CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship", "native_country"]
# Candidate label names and value markers used to find the label column of a table.
TARGET_CANDIDATES = ["income", "Income", "target", "label", "class", "y"]
TARGET_MARKERS = [">50k", "<=50k", "50k", "k"]

CAR_ID, CAR_TARGET = "car_id", "price"
CAR_DROP = ["car_id", "listed_at"]
SPECIMEN_ID = "specimen_id"
SPECIMEN_MEASURES = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]


def before_cutoff(col: str) -> F.Column:
    return F.col(col) < F.lit(TRAIN_CUTOFF)


# --- income -------------------------------------------------------------------------


def income_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The census-style table with '?' cells, NaN and infinities turned into NULL."""
    return prof.nullify(read_table(spark, tables_dir, "income_survey"), tokens=["?"])


def nullify_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income_clean(spark, tables_dir)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.class_distribution(read_table(spark, tables_dir, "income_survey"), INCOME_LABEL)


def feasible_nu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.feasible_nu(class_distribution(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split keeping each income class's share; exact test size."""
    df = read_table(spark, tables_dir, "income_survey").select(INCOME_ID, INCOME_LABEL)
    return S.stratified_split(df, INCOME_ID, INCOME_LABEL, 0.2, SEED).select(INCOME_ID, "split")


def income_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean income rows with their ``split`` column."""
    clean = income_clean(spark, tables_dir)
    split = S.stratified_split(clean.select(INCOME_ID, INCOME_LABEL), INCOME_ID, INCOME_LABEL, 0.2, SEED)
    return clean.join(split.select(INCOME_ID, "split"), INCOME_ID)


def impute_numeric_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median of finite training values fills NULLs of the six numeric census columns."""
    df = income_split(spark, tables_dir)
    fills = P.median_fills(df.where(F.col("split") == "train"), INCOME_NUMERIC)
    return df.select(INCOME_ID, *[P.fill(F.col(c).cast("double"), fills[c]).alias(c) for c in INCOME_NUMERIC])


def detect_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "income_survey")
    name, rule = prof.detect_target(df, TARGET_CANDIDATES, TARGET_MARKERS)
    return spark.createDataFrame([(name, rule)], "target_column string, rule string")


# --- cars ---------------------------------------------------------------------------


def _cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "car_listings")


def car_numeric_columns(df: DataFrame, exclude: tuple[str, ...] = (CAR_ID,)) -> list[str]:
    return [f.name for f in df.schema.fields if prof.is_numeric(f.dataType) and f.name not in exclude]


def car_string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and per numeric column: n, mean, sample deviation, min, exact quartiles, max."""
    df = _cars(spark, tables_dir)
    cols = car_numeric_columns(df)
    out = prof.describe_columns(df, cols, "column_name")
    n_rows = df.count()
    return out.select("column_name", F.lit(n_rows).cast("bigint").alias("n_rows"), "n", "mean", "stddev", "min", "q25",
                      "q50", "q75", "max")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _cars(spark, tables_dir)
    return prof.correlation_long(df, car_numeric_columns(df), "column_a", "column_b")


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _cars(spark, tables_dir)
    rows = prof.column_roles(df.schema, CAR_TARGET, CAR_DROP)
    return spark.createDataFrame(rows, "position int, name string, role string")


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _cars(spark, tables_dir).select(CAR_ID)
    return S.holdout_split(df, CAR_ID, 0.2, SEED).select(CAR_ID, "split")


def _car_time_train(df: DataFrame) -> DataFrame:
    return df.where(before_cutoff("listed_at"))


def car_feature_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    numeric = car_numeric_columns(df, exclude=(CAR_ID, CAR_TARGET))
    return numeric, car_string_columns(df)


def impute_numeric_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _cars(spark, tables_dir)
    cols, _ = car_feature_columns(df)
    fills = P.mean_fills(_car_time_train(df), cols)
    return df.select(CAR_ID, *[P.fill(F.col(c).cast("double"), fills[c]).alias(c) for c in cols])


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _cars(spark, tables_dir)
    _, cols = car_feature_columns(df)
    modes = P.mode_fills(_car_time_train(df), cols)
    return df.select(CAR_ID, *[P.fill(F.col(c), modes[c]).alias(c) for c in cols])


def standardize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _cars(spark, tables_dir)
    cols, _ = car_feature_columns(df)
    stats = P.scale_stats(_car_time_train(df), cols, ddof=0)
    return df.select(CAR_ID, *[P.standardized(F.col(c), stats[c]).alias(c) for c in cols])


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _cars(spark, tables_dir)
    vocab = P.vocabularies(_car_time_train(df), ["carname"])["carname"]
    return df.select(
        CAR_ID,
        P.one_hot_position(F.col("carname"), vocab).alias("position"),
        F.lit(len(vocab)).cast("int").alias("vocabulary_size"),
    )


def preprocess_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse model input per listing: scaled numerics, then one-hot categoricals."""
    df = _cars(spark, tables_dir)
    numeric, categorical = car_feature_columns(df)
    design = P.fit_design(_car_time_train(df), numeric, categorical, "mean")
    out = design.sparse_entries(df, CAR_ID)
    return out.select(CAR_ID, F.col("position").cast("int").alias("position"), "name", "value")


# --- specimens ------------------------------------------------------------------------


def _specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "specimens")


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.drop_incomplete(_specimens(spark, tables_dir))


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _specimens(spark, tables_dir)
    codes = P.label_codes(df, "species")
    mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))]) if codes else None
    code = mapping[F.col("species")] if mapping is not None else F.lit(None)
    return df.select(SPECIMEN_ID, "species", code.cast("int").alias("label_code"))


def assign_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _specimens(spark, tables_dir).select(SPECIMEN_ID)
    return S.assign_folds(df, SPECIMEN_ID, 5, 5, SEED)


# --- shoppers -------------------------------------------------------------------------


def clean_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "shopper_profiles")
    rows = prof.clean_names(df.columns)
    return spark.createDataFrame(rows, "position int, original string, trimmed string, lowered string")


def shopper_columns(df: DataFrame) -> tuple[str, str]:
    income = prof.pick_by_keywords(df.columns, ["annual", "income"])
    spending = prof.pick_by_keywords(df.columns, ["spending"], ["score", "1-100"])
    return income, spending


def select_by_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income and spending-score columns found by keywords, returned as DOUBLE."""
    df = read_table(spark, tables_dir, "shopper_profiles")
    income, spending = shopper_columns(df)
    return df.select(
        "customer_id",
        finite_or_null(F.col(income).cast("double")).alias("income"),
        finite_or_null(F.col(spending).cast("double")).alias("spending"),
    )


# --- reference SQL (DuckDB dialect, tables registered as views under their names) ----

CLASS_SHARES_SQL = """
SELECT income AS label, COUNT(*) AS n, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () AS share
FROM income_survey WHERE income IS NOT NULL GROUP BY income
"""

FEASIBLE_NU_SQL = """
WITH shares AS (
  SELECT COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () AS share
  FROM income_survey WHERE income IS NOT NULL GROUP BY income)
SELECT MIN(share) AS min_share, LEAST(GREATEST(0.9 * MIN(share), 0.01), 0.5) AS nu FROM shares
"""

COMPLETE_SPECIMENS_SQL = """
SELECT * FROM specimens
WHERE specimen_id IS NOT NULL AND collected_at IS NOT NULL AND site IS NOT NULL AND species IS NOT NULL
  AND sepal_length_cm IS NOT NULL AND NOT isnan(sepal_length_cm)
  AND sepal_width_cm IS NOT NULL AND NOT isnan(sepal_width_cm)
  AND petal_length_cm IS NOT NULL AND NOT isnan(petal_length_cm)
  AND petal_width_cm IS NOT NULL AND NOT isnan(petal_width_cm)
"""

SPECIES_CODES_SQL = """
WITH classes AS (
  SELECT species, CAST(ROW_NUMBER() OVER (ORDER BY species) - 1 AS INTEGER) AS label_code
  FROM (SELECT DISTINCT species FROM specimens WHERE species IS NOT NULL))
SELECT s.specimen_id, s.species, c.label_code FROM specimens s LEFT JOIN classes c USING (species)
"""

CAR_MEAN_FILL_SQL = """
WITH fills AS (
  SELECT {means} FROM car_listings WHERE listed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT car_id, {filled} FROM car_listings, fills
""".format(
    means=", ".join(
        f"AVG(CASE WHEN isnan({c}::DOUBLE) OR isinf({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END) AS f_{c}"
        for c in ["symboling", "wheelbase", "carlength", "carwidth", "carheight", "curbweight", "enginesize", "boreratio",
                  "stroke", "compressionratio", "horsepower", "peakrpm", "citympg", "highwaympg"]
    ),
    filled=", ".join(
        f"COALESCE({c}::DOUBLE, f_{c}) AS {c}"
        for c in ["symboling", "wheelbase", "carlength", "carwidth", "carheight", "curbweight", "enginesize", "boreratio",
                  "stroke", "compressionratio", "horsepower", "peakrpm", "citympg", "highwaympg"]
    ),
)

CAR_STANDARDIZED_SQL = """
WITH stats AS (
  SELECT {stats} FROM car_listings WHERE listed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT car_id, {scaled} FROM car_listings, stats
""".format(
    stats=", ".join(
        f"AVG({c}::DOUBLE) AS m_{c}, STDDEV_POP({c}::DOUBLE) AS s_{c}"
        for c in ["symboling", "wheelbase", "carlength", "carwidth", "carheight", "curbweight", "enginesize", "boreratio",
                  "stroke", "compressionratio", "horsepower", "peakrpm", "citympg", "highwaympg"]
    ),
    scaled=", ".join(
        f"({c}::DOUBLE - m_{c}) / CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 1.0 ELSE s_{c} END AS {c}"
        for c in ["symboling", "wheelbase", "carlength", "carwidth", "carheight", "curbweight", "enginesize", "boreratio",
                  "stroke", "compressionratio", "horsepower", "peakrpm", "citympg", "highwaympg"]
    ),
)

CARNAME_ONE_HOT_SQL = """
WITH vocab AS (
  SELECT carname, CAST(ROW_NUMBER() OVER (ORDER BY carname) - 1 AS INTEGER) AS position
  FROM (SELECT DISTINCT carname FROM car_listings
        WHERE listed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' AND carname IS NOT NULL)),
size AS (SELECT CAST(COUNT(*) AS INTEGER) AS vocabulary_size FROM vocab)
SELECT c.car_id, v.position, size.vocabulary_size
FROM car_listings c LEFT JOIN vocab v USING (carname), size
"""

CAR_PROFILE_SQL = """
WITH long AS (
  UNPIVOT (SELECT {cols} FROM car_listings) ON {names} INTO NAME column_name VALUE v)
SELECT column_name, (SELECT COUNT(*) FROM car_listings) AS n_rows, COUNT(v) AS n, AVG(v) AS mean,
       CASE WHEN COUNT(v) >= 2 THEN STDDEV_SAMP(v) END AS stddev, MIN(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, MAX(v) AS max
FROM long GROUP BY column_name
""".format(
    cols=", ".join(
        f"{c}::DOUBLE AS {c}"
        for c in ["symboling", "wheelbase", "carlength", "carwidth", "carheight", "curbweight", "enginesize", "boreratio",
                  "stroke", "compressionratio", "horsepower", "peakrpm", "citympg", "highwaympg", "price"]
    ),
    names=", ".join(["symboling", "wheelbase", "carlength", "carwidth", "carheight", "curbweight", "enginesize",
                     "boreratio", "stroke", "compressionratio", "horsepower", "peakrpm", "citympg", "highwaympg", "price"]),
)
