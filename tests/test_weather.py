import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from varda.operators.series import FEATURES, chronological_split, series_coverage, series_features
from varda.plans import weather


def test_rolling_and_difference_example(spark):
    temps = [10.0, 12.0, 17.0, 13.0, 18.0]
    rows = [(1, pd.Timestamp("2024-01-01") + pd.Timedelta(hours=i), t, 50.0, 5.0, 1000.0 + t, 10.0 * i, 0.0, 1.0, 90.0)
            for i, t in enumerate(temps)]
    df = spark.createDataFrame(
        [tuple(v.to_pydatetime() if isinstance(v, pd.Timestamp) else v for v in r) for r in rows],
        "station_id long, ts timestamp_ntz, temperature_2m double, relative_humidity_2m double, dew_point_2m double, "
        "pressure_msl double, cloud_cover double, shortwave_radiation double, wind_speed_10m double, wind_direction_10m double")
    out = series_features(df, ["station_id"], "ts", "same_hour", complete_only=False).orderBy("ts").collect()
    assert [r["roll3"] for r in out] == [None, None, 13.0, 14.0, 16.0]
    assert [r["dpress3"] for r in out] == [None, None, None, 3.0, 6.0]
    assert [r["td_spread"] for r in out] == [t - 5.0 for t in temps]
    causal = series_features(df, ["station_id"], "ts", "causal", complete_only=False).orderBy("ts").collect()
    assert causal[4]["roll3"] == pytest.approx((12 + 17 + 13) / 3)


def test_chronological_split_counts(spark):
    df = spark.createDataFrame([(1, i) for i in range(7)], "k long, ts long")
    out = chronological_split(df, ["k"], "ts", 0.8).collect()
    assert sum(r["is_train"] for r in out) == 5


def _pandas_clean(tables_dir):
    raw = pd.read_parquet(f"{tables_dir}/weather_hourly.parquet")
    raw = raw.sort_values("received_at").groupby(["station_id", "ts"]).tail(1)
    return raw.sort_values(["station_id", "ts"])


def test_ingest_keeps_latest_delivery(spark, tables_dir):
    expected = _pandas_clean(tables_dir)
    got = weather.ingest_hourly(spark, tables_dir).toPandas()
    assert len(got) == len(expected)
    counts = pd.read_parquet(f"{tables_dir}/weather_hourly.parquet").groupby(["station_id", "ts"]).size()
    assert got["n_deliveries"].sum() == counts.sum()
    m = got.merge(expected, on=["station_id", "ts"], suffixes=("", "_e"))
    e = m["temperature_2m_e"].where(~m["temperature_2m_e"].isna(), None)
    assert ((m["temperature_2m"] == e) | (m["temperature_2m"].isna() & e.isna())).all()


def test_persistence_backtest_matches_pandas(spark, tables_dir):
    clean = _pandas_clean(tables_dir)
    measures = ["temperature_2m", "relative_humidity_2m", "dew_point_2m", "pressure_msl", "cloud_cover",
                "shortwave_radiation", "wind_speed_10m", "wind_direction_10m"]
    got = {r["station_id"]: r for r in weather.backtest_persistence(spark, tables_dir).collect()}
    for station, g in clean.groupby("station_id"):
        t = g.temperature_2m
        g = g.assign(lag1=t.shift(1), lag2=t.shift(2), lag3=t.shift(3), dp=g.pressure_msl - g.pressure_msl.shift(3),
                     dc=g.cloud_cover - g.cloud_cover.shift(3))
        g = g.dropna(subset=measures + ["lag1", "lag2", "lag3", "dp", "dc"])
        if g.empty:
            assert station not in got
            continue
        n_train = math.floor(0.8 * len(g))
        test = g.iloc[n_train:]
        r = got[station]
        assert (r["n_complete"], r["n_train"], r["n_test"]) == (len(g), n_train, len(test))
        if len(test):
            assert r["mae"] == pytest.approx(np.mean(np.abs(test.temperature_2m - test.lag1)))


def test_request_statuses(spark, tables_dir):
    out = weather.request_features(spark, tables_dir)
    requests = pd.read_parquet(f"{tables_dir}/forecast_requests.parquet")
    assert out.count() == len(requests)
    ok = out.where(F.col("status") == "ok")
    assert ok.where(" OR ".join(f"{c} IS NULL" for c in FEATURES[:6])).count() == 0
    assert set(r[0] for r in out.select("status").distinct().collect()) <= {"ok", "absent", "short_history"}


def test_series_coverage_hand_worked(spark):
    t = lambda h: pd.Timestamp("2024-03-30") + pd.Timedelta(hours=h)
    r = lambda h: (pd.Timestamp("2024-06-01") + pd.Timedelta(minutes=h)).tz_localize("UTC")
    rows = [
        # station 1: hours 0, 1, 2, then an outage of 7 hours, 10, 11, then a 2-hour gap, 14
        (1, t(0), r(0)), (1, t(0), r(0)), (1, t(0), r(0)),  # one delivery and two copies
        (1, t(1), r(1)), (1, t(1), r(5)),  # a re-delivery of hour 1
        (1, t(2), r(2)),
        (1, t(10), r(10)), (1, t(11), r(11)), (1, t(11), r(30)), (1, t(11), r(30)),
        (1, t(14), r(14)),
        # station 2: a single hour
        (2, t(5), r(5)),
    ]
    df = spark.createDataFrame(
        [(k, a.to_pydatetime(), b.to_pydatetime()) for k, a, b in rows],
        "station_id long, ts timestamp_ntz, received_at timestamp")
    got = {row["station_id"]: row.asDict() for row in series_coverage(df, ["station_id"], "ts", "received_at", 6).collect()}
    one = got[1]
    assert one["span_hours"] == 15 and one["hours_present"] == 6 and one["missing_hours"] == 9
    assert one["coverage"] == pytest.approx(6 / 15)
    assert one["outages"] == 1 and one["longest_outage_hours"] == 7
    assert one["deliveries"] == 11 and one["copies"] == 3 and one["redelivered_hours"] == 2
    two = got[2]
    assert two["span_hours"] == 1 and two["coverage"] == 1.0
    assert two["outages"] == 0 and two["longest_outage_hours"] == 0 and two["copies"] == 0


def test_series_coverage_ignores_session_time_zone(spark):
    # 2024-03-31 02:00 does not exist in Europe/Madrid; the wall clock still counts it.
    hours = [pd.Timestamp("2024-03-31 00:00") + pd.Timedelta(hours=h) for h in (0, 1, 5)]
    df = spark.createDataFrame([(1, h.to_pydatetime(), h.to_pydatetime()) for h in hours],
                               "station_id long, ts timestamp_ntz, received_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
        row = series_coverage(df, ["station_id"], "ts", "received_at", 3).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["span_hours"] == 6 and row["longest_outage_hours"] == 3 and row["outages"] == 1


def test_forecasts_come_from_a_saved_model_folder(spark, tables_dir, monkeypatch):
    params, folder = weather.train_models(spark, tables_dir)
    monkeypatch.setattr(weather, "train_models", None)  # serving must not train
    served = weather.predict_at(spark, tables_dir, folder).toPandas()
    known = {r["station_id"] for r in params.select("station_id").distinct().collect()}
    answered = served[served["status"] == "ok"]
    assert len(answered) and set(answered["station_id"]) <= known
    assert answered["predicted_temperature"].notna().all()
    assert served.loc[served["status"] != "ok", "predicted_temperature"].isna().all()


def test_least_squares_leaves_the_intercept_free():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, len(FEATURES)))
    x[:, 1] = 1 - x[:, 0]  # dependent features: many exact solutions
    table = pd.DataFrame(x, columns=FEATURES).assign(station_id=1, ts=range(60), is_train=[i < 45 for i in range(60)])
    table[weather.TARGET] = 100 + 2 * table[FEATURES[0]]
    assert weather._lstsq_backtest(table)["mae"][0] == pytest.approx(0, abs=1e-9)
