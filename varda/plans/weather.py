"""Weather jobs: clean hourly series, features, backtests, profiles and served forecasts.

Every job takes the folder holding the raw tables.  The clean series is the
input of all other jobs; it is written once per run to the shared work folder
and read back, so later stages start from a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.operators.series import (
    FEATURES,
    MEASURES,
    TARGET,
    chronological_split,
    latest_deliveries,
    series_coverage,
    series_features,
)
from varda.session import ship_package, write_and_reload
from varda.sources.tables import read_table

KEYS = ["station_id"]


def ingest_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean hourly series: one row per station-hour from its latest delivery.

    NaN measures become NULL, ``n_deliveries`` counts every delivery (repeats
    included) and hours without a delivery stay absent.  The result is written
    as a Parquet table in the work folder and returned from there.
    """
    raw = read_table(spark, tables_dir, "weather_hourly")
    clean = latest_deliveries(raw, KEYS, "ts", "received_at", MEASURES)
    clean = clean.repartition("station_id").sortWithinPartitions("station_id", "ts")
    return write_and_reload(clean, spark, "weather_clean")


# Shortest run of absent hours reported as an outage: longer than the three-hour
# lags the series features look back over.
OUTAGE_HOURS = 6


def station_coverage(spark: SparkSession, tables_dir: str, min_gap_hours: int = OUTAGE_HOURS) -> DataFrame:
    """Per station: first and last hour, hours present and missing, outages, copies and re-deliveries.

    Read from the raw deliveries, before deduplication, so a team can decide which
    stations have enough continuous history to train on and which deliveries to
    re-fetch or clean at the source.
    """
    raw = read_table(spark, tables_dir, "weather_hourly")
    return series_coverage(raw, KEYS, "ts", "received_at", min_gap_hours)


def clean_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_hourly(spark, tables_dir)


def station_hour_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty features per station-hour in the same-hour layout (two contain the current target)."""
    return series_features(clean_series(spark, tables_dir), KEYS, "ts", mode="same_hour")


def causal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty features per station-hour built from earlier rows only."""
    return series_features(clean_series(spark, tables_dir), KEYS, "ts", mode="causal")


def _per_station_errors(scored: DataFrame) -> DataFrame:
    """mae/rmse over test rows per station; NULL when a station has no test row."""
    err = F.col(TARGET) - F.col("prediction")
    test = ~F.col("is_train")
    return scored.groupBy("station_id").agg(
        F.first("n_complete").alias("n_complete"),
        F.first("n_train").alias("n_train"),
        F.count(F.when(test, 1)).alias("n_test"),
        F.avg(F.when(test, F.abs(err))).alias("mae"),
        F.sqrt(F.avg(F.when(test, err * err))).alias("rmse"),
    )


def backtest_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: chronological 80/20 split of complete rows, 'same as previous row' forecast."""
    feats = station_hour_features(spark, tables_dir)
    split = chronological_split(feats, KEYS, "ts", 0.8).withColumn("prediction", F.col("lag1"))
    return _per_station_errors(split).select("station_id", "n_complete", "n_train", "n_test", "mae", "rmse")


def measure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each measure."""
    from varda.operators.profile import describe_columns

    clean = clean_series(spark, tables_dir)
    out = describe_columns(clean, MEASURES, name_col="measure")
    return out.select("measure", "n", "mean", "stddev", "min", "q25", "q50", "q75", "max")


def measure_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measures, rounded to 3 decimals."""
    from varda.operators.profile import correlation_long

    clean = clean_series(spark, tables_dir)
    return correlation_long(clean, MEASURES, "measure_a", "measure_b")




def unnest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten stored archive payloads into one row per hour; invalid payloads go to a quarantine.

    Both the rows and the quarantine (payload_id, station_id, reason) are written
    to the work folder; the flattened rows are returned.
    """
    from varda.sources.payloads import unnest_hourly

    payloads = read_table(spark, tables_dir, "weather_payloads")
    rows, quarantine = unnest_hourly(payloads, ["payload_id", "station_id"], "payload", MEASURES)
    write_and_reload(quarantine, spark, "weather_quarantine")
    return write_and_reload(rows, spark, "weather_unnested")


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payloads rejected by the flattening job, with the first reason each one fails."""
    from varda.sources.payloads import validate

    payloads = read_table(spark, tables_dir, "weather_payloads")
    checked = validate(payloads, "payload", MEASURES)
    return checked.where(F.col("reason").isNotNull()).select("payload_id", "station_id", "reason")


def request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forecast request with its status and rebuilt feature row."""
    from varda.operators.series import request_features as build

    requests = read_table(spark, tables_dir, "forecast_requests")
    feats = build(requests, clean_series(spark, tables_dir))
    out = requests.select("request_id", "station_id", "at").join(feats, ["station_id", "at"], "left")
    return out.select("request_id", "station_id", "at", "status", *FEATURES)


def _lstsq_backtest(pdf):
    import numpy as np
    import pandas as pd

    pdf = pdf.sort_values("ts")
    train = pdf[pdf["is_train"]]
    test = pdf[~pdf["is_train"]]
    n_test = len(test)
    mae = rmse = None
    if n_test and len(train):
        x, y = train[FEATURES].to_numpy(dtype="float64"), train[TARGET].to_numpy(dtype="float64")
        # Centred, so that the minimum norm concerns the features and leaves the intercept free.
        beta, *_ = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)
        xt = test[FEATURES].to_numpy(dtype="float64")
        err = test[TARGET].to_numpy(dtype="float64") - y.mean() - (xt - x.mean(axis=0)) @ beta
        mae = float(np.mean(np.abs(err)))
        rmse = float(np.sqrt(np.mean(err * err)))
    return pd.DataFrame(
        {
            "station_id": [int(pdf["station_id"].iloc[0])],
            "n_complete": [int(len(pdf))],
            "n_train": [int(len(train))],
            "n_test": [int(n_test)],
            "mae": [mae],
            "rmse": [rmse],
        }
    )


def backtest_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: least squares on the earlier 80% of causal feature rows, errors on the rest.

    Each station's rows (bounded by its span of years) are fitted inside one task
    with NumPy's minimum-norm least squares, so a rank-deficient design (a month
    that never changes) still has a well-defined fit.
    """
    ship_package(spark)
    feats = causal_features(spark, tables_dir)
    split = chronological_split(feats, KEYS, "ts", 0.8).select("station_id", "ts", TARGET, *FEATURES, "is_train")
    schema = "station_id long, n_complete long, n_train long, n_test long, mae double, rmse double"
    return split.groupBy("station_id").applyInPandas(_lstsq_backtest, schema)



def _huber_params():
    from varda.operators.boosting import HuberParams

    return HuberParams()


def _by_station(df: DataFrame):
    """Rows grouped by station, in as many tasks as a shuffle has: a fit takes long for its few rows."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "station_id").groupBy("station_id")


def _boosted_backtest(pdf):
    import numpy as np
    import pandas as pd

    from varda.operators.boosting import fit_huber, predict_nodes

    params = _huber_params()
    pdf = pdf.sort_values("ts")
    train = pdf[pdf["is_train"]]
    test = pdf[~pdf["is_train"]]
    mae = rmse = None
    if len(test) and len(train):
        init, trees = fit_huber(train[FEATURES].to_numpy("float64"), train[TARGET].to_numpy("float64"), params)
        pred = predict_nodes(trees, init, params.rate, test[FEATURES].to_numpy("float64"))
        err = test[TARGET].to_numpy("float64") - pred
        mae, rmse = float(np.mean(np.abs(err))), float(np.sqrt(np.mean(err * err)))
    return pd.DataFrame({"station_id": [int(pdf["station_id"].iloc[0])], "n_complete": [len(pdf)], "n_train": [len(train)],
                         "n_test": [len(test)], "mae": [mae], "rmse": [rmse]})


def backtest_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: Huber-loss boosted trees on the earlier 80% of same-hour feature rows."""
    ship_package(spark)
    feats = station_hour_features(spark, tables_dir)
    split = chronological_split(feats, KEYS, "ts", 0.8).select("station_id", "ts", TARGET, *FEATURES, "is_train")
    schema = "station_id long, n_complete long, n_train long, n_test long, mae double, rmse double"
    return _by_station(split).applyInPandas(_boosted_backtest, schema)


MODEL_SCHEMA = (
    "station_id long, tree int, node int, feature int, threshold double, left int, right int, value double, "
    "n_train long, train_mae double"
)


def _train_station(pdf):
    import numpy as np
    import pandas as pd

    from varda.operators.boosting import fit_and_predict, model_rows

    params = _huber_params()
    x = pdf[FEATURES].to_numpy("float64")
    y = pdf[TARGET].to_numpy("float64")
    init, trees, found = fit_and_predict(x, y, params)
    train_mae = float(np.mean(np.abs(y - found)))
    rows = model_rows(int(pdf["station_id"].iloc[0]), init, params.rate, trees)
    out = pd.DataFrame(rows, columns=["station_id", "tree", "node", "feature", "threshold", "left", "right", "value"])
    out["n_train"] = len(pdf)
    out["train_mae"] = train_mae
    return out


def train_models(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Fits one Huber boosting model per station on all its complete rows and saves the store."""
    ship_package(spark)
    from varda.session import new_output_path
    from varda.sources.model_store import save_table_model

    feats = station_hour_features(spark, tables_dir).select("station_id", "ts", TARGET, *FEATURES)
    params = _by_station(feats).applyInPandas(_train_station, MODEL_SCHEMA)
    path = new_output_path(spark, "weather_models")
    save_table_model(params, FEATURES, path)
    return spark.read.parquet(path + "/params"), path


def train_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: rows used, feature count and the saved model's training MAE."""
    params, _ = train_models(spark, tables_dir)
    head = params.where(F.col("tree") == -1)
    return head.select("station_id", "n_train", F.lit(len(FEATURES)).cast("int").alias("n_features"), "train_mae")


def _predict_station(requests, model, features):
    import pandas as pd

    from varda.operators.boosting import model_from_rows, predict_nodes

    if requests.empty:
        return pd.DataFrame({"request_id": [], "prediction": []})
    if model.empty:
        return pd.DataFrame({"request_id": requests["request_id"], "prediction": [None] * len(requests)})
    rows = model[["tree", "node", "feature", "threshold", "left", "right", "value"]].itertuples(index=False, name=None)
    init, rate, trees = model_from_rows(rows)
    pred = predict_nodes(trees, init, rate, requests[features].to_numpy("float64"))
    return pd.DataFrame({"request_id": requests["request_id"], "prediction": pred})


def predict_with_store(requests: DataFrame, params: DataFrame, features: list[str]) -> DataFrame:
    """(request_id, prediction) for feature rows of stations that have a model.

    Requests and model rows are co-grouped by station, so each task loads one
    station's trees once and scores all of that station's requests.
    """
    ok = requests.select("request_id", "station_id", *features)
    nodes = params.select("station_id", "tree", "node", "feature", "threshold", "left", "right", "value")
    return ok.groupBy("station_id").cogroup(nodes.groupBy("station_id")).applyInPandas(
        lambda asked, model: _predict_station(asked, model, features), "request_id long, prediction double"
    )


def predict_at(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """Serve forecast requests with saved per-station models (2 decimals) or a refusal status.

    ``models`` is a folder that ``train_models`` wrote; without one, models are trained and saved first.
    """
    ship_package(spark)
    from varda.sources.model_store import load_table_model

    params, features = load_table_model(spark, models or train_models(spark, tables_dir)[1])
    reqs = request_features(spark, tables_dir)
    stations = params.select("station_id").distinct()
    has_model = reqs.join(stations.withColumn("_m", F.lit(True)), "station_id", "left")
    status = F.when((F.col("status") == "ok") & F.col("_m").isNull(), F.lit("no_model")).otherwise(F.col("status"))
    scored_in = has_model.where((F.col("status") == "ok") & F.col("_m").isNotNull())
    preds = predict_with_store(scored_in, params, features)
    out = has_model.join(preds, "request_id", "left")
    return out.select(
        "request_id",
        "station_id",
        "at",
        status.alias("status"),
        F.when(status == "ok", F.round("prediction", 2)).alias("predicted_temperature"),
    )


# --- reference SQL (DuckDB dialect, tables registered as views under their names) ----

_MEASURE_LIST = ", ".join(MEASURES)

CLEAN_SERIES_SQL = f"""
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, ts ORDER BY received_at DESC) AS rn,
         COUNT(*) OVER (PARTITION BY station_id, ts) AS n_deliveries
  FROM weather_hourly)
SELECT station_id, ts,
       {", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)},
       received_at, n_deliveries
FROM ranked WHERE rn = 1
"""

PERSISTENCE_BACKTEST_SQL = f"""
WITH clean AS ({CLEAN_SERIES_SQL}),
feats AS (
  SELECT station_id, ts, temperature_2m, {_MEASURE_LIST},
         LAG(temperature_2m, 1) OVER w AS lag1, LAG(temperature_2m, 2) OVER w AS lag2,
         LAG(temperature_2m, 3) OVER w AS lag3,
         pressure_msl - LAG(pressure_msl, 3) OVER w AS dpress3, cloud_cover - LAG(cloud_cover, 3) OVER w AS dcloud3
  FROM clean WINDOW w AS (PARTITION BY station_id ORDER BY ts)),
complete AS (
  SELECT * FROM feats
  WHERE {" AND ".join(f"{m} IS NOT NULL" for m in MEASURES)}
    AND lag1 IS NOT NULL AND lag2 IS NOT NULL AND lag3 IS NOT NULL AND dpress3 IS NOT NULL AND dcloud3 IS NOT NULL),
split AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY ts) AS pos,
         COUNT(*) OVER (PARTITION BY station_id) AS n_complete
  FROM complete)
SELECT station_id, MAX(n_complete) AS n_complete, CAST(FLOOR(MAX(n_complete) * 0.8) AS BIGINT) AS n_train,
       COUNT(*) FILTER (WHERE pos > FLOOR(n_complete * 0.8)) AS n_test,
       AVG(ABS(temperature_2m - lag1)) FILTER (WHERE pos > FLOOR(n_complete * 0.8)) AS mae,
       SQRT(AVG((temperature_2m - lag1) * (temperature_2m - lag1)) FILTER (WHERE pos > FLOOR(n_complete * 0.8))) AS rmse
FROM split GROUP BY station_id
"""

MEASURE_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_SERIES_SQL}),
long AS (UNPIVOT (SELECT {_MEASURE_LIST} FROM clean) ON {_MEASURE_LIST} INTO NAME measure VALUE v)
SELECT measure, COUNT(v) AS n, AVG(v) AS mean, CASE WHEN COUNT(v) >= 2 THEN STDDEV_SAMP(v) END AS stddev,
       MIN(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       MAX(v) AS max
FROM long GROUP BY measure
"""

STATION_COVERAGE_SQL = f"""
WITH versions AS (
  SELECT station_id, ts, received_at, COUNT(*) AS n_rows FROM weather_hourly GROUP BY station_id, ts, received_at),
hours AS (
  SELECT station_id, ts, COUNT(*) AS n_versions, SUM(n_rows) AS n_rows FROM versions GROUP BY station_id, ts),
gaps AS (
  SELECT *, date_diff('hour', LAG(ts) OVER (PARTITION BY station_id ORDER BY ts), ts) - 1 AS gap FROM hours)
SELECT station_id, MIN(ts) AS first_hour, MAX(ts) AS last_hour,
       date_diff('hour', MIN(ts), MAX(ts)) + 1 AS span_hours,
       COUNT(*) AS hours_present,
       date_diff('hour', MIN(ts), MAX(ts)) + 1 - COUNT(*) AS missing_hours,
       COUNT(*) / (date_diff('hour', MIN(ts), MAX(ts)) + 1) AS coverage,
       COUNT(*) FILTER (WHERE gap >= {OUTAGE_HOURS}) AS outages,
       COALESCE(MAX(gap), 0) AS longest_outage_hours,
       SUM(n_rows) AS deliveries,
       SUM(n_rows) - SUM(n_versions) AS copies,
       COUNT(*) FILTER (WHERE n_versions > 1) AS redelivered_hours
FROM gaps GROUP BY station_id
"""
