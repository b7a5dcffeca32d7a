"""Reading the raw tables as they are stored.

Jobs see the names and types in the files, so a table without a column that a job needs
fails in that job instead of yielding nulls.  The schemas below are the expected ones, for
streams, which can't look at files that have yet to arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "pressure_msl",
    "cloud_cover",
    "shortwave_radiation",
    "wind_speed_10m",
    "wind_direction_10m",
]


def _fields(spec: str) -> T.StructType:
    kinds = {
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "double": T.DoubleType(),
        "string": T.StringType(),
        "boolean": T.BooleanType(),
        "timestamp": T.TimestampType(),
        "timestamp_ntz": T.TimestampNTZType(),
        "date": T.DateType(),
    }
    out = []
    for part in spec.split(","):
        name, kind = part.strip().split(" ")
        out.append(T.StructField(name, kinds[kind], True))
    return T.StructType(out)


SCHEMAS: dict[str, T.StructType] = {
    "weather_hourly": _fields(
        "station_id bigint, ts timestamp_ntz, "
        + ", ".join(f"{m} double" for m in _MEASURES)
        + ", received_at timestamp"
    ),
    "weather_payloads": _fields(
        "payload_id bigint, station_id bigint, fetched_at timestamp, start_date date, end_date date, payload string"
    ),
    "forecast_requests": _fields("request_id bigint, station_id bigint, at timestamp_ntz, requested_at timestamp"),
    "income_survey": _fields(
        "record_id bigint, age int, workclass string, fnlwgt bigint, education string, educational_num int, "
        "marital_status string, occupation string, relationship string, capital_gain double, capital_loss double, "
        "hours_per_week int, native_country string, income string"
    ),
    "car_listings": _fields(
        "car_id bigint, listed_at timestamp, symboling int, carname string, fueltype string, aspiration string, "
        "doornumber string, carbody string, drivewheel string, enginelocation string, wheelbase double, "
        "carlength double, carwidth double, carheight double, curbweight int, enginetype string, "
        "cylindernumber string, enginesize int, fuelsystem string, boreratio double, stroke double, "
        "compressionratio double, horsepower int, peakrpm int, citympg int, highwaympg int, price double"
    ),
    "specimens": _fields(
        "specimen_id bigint, collected_at timestamp, site string, sepal_length_cm double, sepal_width_cm double, "
        "petal_length_cm double, petal_width_cm double, species string"
    ),
    "shopper_profiles": _fields(
        "customer_id bigint, gender string, age int, annual_income_k int, spending_score int"
    ),
    "catalog_rows": _fields(
        "nombre string, color string, citrica string, tropical string, con_semillas string, se_pela string, "
        "dulce string, apariciones string"
    ),
    "guess_rounds": _fields(
        "round_id bigint, played_at timestamp, received_at timestamp, color string, citrica boolean, "
        "tropical boolean, con_semillas boolean, se_pela boolean, dulce boolean, outcome string, nombre string"
    ),
    "chat_turns": _fields(
        "conv_id bigint, turn int, user_id bigint, channel string, sent_at timestamp, received_at timestamp, "
        "text string"
    ),
    "route_rules": _fields("tier string, priority int, pattern string, intent string"),
    "route_replies": _fields("intent string, reply string"),
}

WEATHER_MEASURES = list(_MEASURES)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    """Whether the table is there, on any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table with its stored columns."""
    return spark.read.parquet(table_path(tables_dir, name))
