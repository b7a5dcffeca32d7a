import glob
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from varda.plans import tabular, weather

CASES = [
    ("class_distribution", tabular.class_distribution, tabular.CLASS_SHARES_SQL, ["label"]),
    ("feasible_nu", tabular.feasible_nu, tabular.FEASIBLE_NU_SQL, []),
    ("drop_incomplete", tabular.drop_incomplete, tabular.COMPLETE_SPECIMENS_SQL, ["specimen_id"]),
    ("encode_labels", tabular.encode_labels, tabular.SPECIES_CODES_SQL, ["specimen_id"]),
    ("impute_numeric_mean", tabular.impute_numeric_mean, tabular.CAR_MEAN_FILL_SQL, ["car_id"]),
    ("standardize_columns", tabular.standardize_columns, tabular.CAR_STANDARDIZED_SQL, ["car_id"]),
    ("one_hot_encode", tabular.one_hot_encode, tabular.CARNAME_ONE_HOT_SQL, ["car_id"]),
    ("describe_numeric", tabular.describe_numeric, tabular.CAR_PROFILE_SQL, ["column_name"]),
    ("weather_ingest_hourly", weather.ingest_hourly, weather.CLEAN_SERIES_SQL, ["station_id", "ts"]),
    ("weather_backtest_persistence", weather.backtest_persistence, weather.PERSISTENCE_BACKTEST_SQL, ["station_id"]),
    ("weather_measure_profile", weather.measure_profile, weather.MEASURE_PROFILE_SQL, ["measure"]),
    ("weather_station_coverage", weather.station_coverage, weather.STATION_COVERAGE_SQL, ["station_id"]),
]


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = out[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]").astype("int64")
        elif out[c].dtype == object:
            out[c] = out[c].astype(object)
    return out


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, tables_dir, name, job, sql, keys):
    got = _normal(job(spark, tables_dir).toPandas())
    exp = _normal(_duck(tables_dir, sql))
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp)
    if keys:
        got = got.sort_values(keys).reset_index(drop=True)
        exp = exp.sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            fa, fb = a.astype("float64").to_numpy(), pd.to_numeric(b, errors="coerce").astype("float64").to_numpy()
            assert np.allclose(fa, fb, rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert [None if pd.isna(x) else x for x in a] == [None if pd.isna(x) else x for x in b], c
