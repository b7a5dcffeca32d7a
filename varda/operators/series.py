"""Hourly series: deduplicating deliveries, lag/rolling features and chronological splits.

Every window here is ``partitionBy(series key).orderBy(ts)``; all features of one
mode share a single window spec, so Spark sorts each series once.  A series is
one station's readings, bounded by its span of years, so one task per series is
the natural unit of work and stations spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varda.functions.calendar import cyclic_calendar
from varda.functions.numeric import nan_to_null

TARGET = "temperature_2m"
COVARIATES = [
    "relative_humidity_2m",
    "dew_point_2m",
    "pressure_msl",
    "cloud_cover",
    "shortwave_radiation",
    "wind_speed_10m",
    "wind_direction_10m",
]
MEASURES = [TARGET] + COVARIATES
# The twenty model features, in the order models are trained and saved with.
FEATURES = [
    "sin_hour",
    "cos_hour",
    "sin_day",
    "cos_day",
    "sin_month",
    "cos_month",
    *COVARIATES,
    "lag1",
    "lag2",
    "lag3",
    "roll3",
    "dpress3",
    "dcloud3",
    "td_spread",
]


def latest_deliveries(raw: DataFrame, keys: list[str], ts: str, received: str, measures: list[str]) -> DataFrame:
    """One row per (keys, ts): the measures of the latest delivery, NaN read as NULL.

    ``max_by`` keeps this a hash aggregation with a map-side partial stage, so
    re-deliveries are collapsed before the shuffle instead of sorted by a window.
    """
    winner = F.max_by(F.struct(*[F.col(m) for m in measures], F.col(received).alias("_received")), F.col(received))
    agg = raw.groupBy(*keys, ts).agg(winner.alias("_w"), F.count(F.lit(1)).alias("n_deliveries"))
    return agg.select(
        *keys,
        ts,
        *[nan_to_null(F.col(f"_w.{m}")).alias(m) for m in measures],
        F.col("_w._received").alias(received),
        "n_deliveries",
    )


def _feature_exprs(cal: dict[str, Column], mode: str, w) -> dict[str, Column]:
    def lag(name: str, n: int) -> Column:
        return F.lag(F.col(name), n).over(w)

    feats: dict[str, Column] = dict(cal)
    if mode == "same_hour":
        for c in COVARIATES:
            feats[c] = F.col(c)
        feats["lag1"] = lag(TARGET, 1)
        feats["lag2"] = lag(TARGET, 2)
        feats["lag3"] = lag(TARGET, 3)
        feats["roll3"] = (lag(TARGET, 2) + lag(TARGET, 1) + F.col(TARGET)) / F.lit(3.0)
        feats["dpress3"] = F.col("pressure_msl") - lag("pressure_msl", 3)
        feats["dcloud3"] = F.col("cloud_cover") - lag("cloud_cover", 3)
        feats["td_spread"] = F.col(TARGET) - F.col("dew_point_2m")
    elif mode == "causal":
        for c in COVARIATES:
            feats[c] = lag(c, 1)
        feats["lag1"] = lag(TARGET, 1)
        feats["lag2"] = lag(TARGET, 2)
        feats["lag3"] = lag(TARGET, 3)
        feats["roll3"] = (lag(TARGET, 3) + lag(TARGET, 2) + lag(TARGET, 1)) / F.lit(3.0)
        feats["dpress3"] = lag("pressure_msl", 1) - lag("pressure_msl", 4)
        feats["dcloud3"] = lag("cloud_cover", 1) - lag("cloud_cover", 4)
        feats["td_spread"] = lag(TARGET, 1) - lag("dew_point_2m", 1)
    else:
        raise ValueError(f"unknown feature mode {mode!r}")
    return feats


def feature_columns(ts: str, mode: str, w) -> dict[str, Column]:
    """The twenty feature expressions over window ``w`` (ordered by ``ts``)."""
    return _feature_exprs(cyclic_calendar(F.col(ts)), mode, w)


def request_features(requests: DataFrame, clean: DataFrame, key: str = "station_id", at: str = "at", ts: str = "ts") -> DataFrame:
    """Serveability and same-hour features of each distinct (key, at) request.

    The history of a request is its series' rows from 00:00 of the previous day to
    23:00 of its own day.  Requests join their history on (key, day) for those two
    days, so each request reads at most two days of rows however long the series is.
    Returns one row per distinct (key, at) with ``status`` ('absent' without a reading
    at ``at``, 'short_history' with fewer than 3 earlier history rows, else 'ok') and
    the features (NULL unless 'ok').
    """
    req = requests.select(key, at).distinct()
    days = req.select(key, at, F.explode(F.array(F.date_sub(F.to_date(F.col(at)), 1), F.to_date(F.col(at)))).alias("_day"))
    hist = clean.withColumn("_day", F.to_date(F.col(ts)))
    joined = days.join(hist, [key, "_day"])
    w = Window.partitionBy(key, at).orderBy(ts)
    feats = feature_columns(ts, "same_hour", w)
    staged = joined.select(key, at, ts, F.row_number().over(w).alias("_pos"), *[e.alias(n) for n, e in feats.items()])
    at_rows = staged.where(F.col(ts) == F.col(at)).drop(ts)
    out = req.join(at_rows, [key, at], "left")
    status = F.when(F.col("_pos").isNull(), F.lit("absent")).when(F.col("_pos") - 1 < 3, F.lit("short_history")).otherwise(F.lit("ok"))
    ok = status == "ok"
    return out.select(key, at, status.alias("status"), *[F.when(ok, F.col(n)).alias(n) for n in FEATURES])


def series_features(
    clean: DataFrame, keys: list[str], ts: str = "ts", mode: str = "same_hour", complete_only: bool = True
) -> DataFrame:
    """The twenty features per series row; rows count, not hours, so gaps are bridged.

    ``mode="same_hour"`` uses the current hour as well, so two features contain the
    current target (``roll3`` and ``td_spread``); ``mode="causal"`` builds every
    feature from earlier rows only.  With ``complete_only`` rows missing the target
    or any feature are dropped, which removes each series' warm-up rows.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    feats = _feature_exprs(cyclic_calendar(F.col(ts)), mode, w)
    out = clean.select(*keys, ts, F.col(TARGET), *[e.alias(n) for n, e in feats.items()])
    if complete_only:
        out = out.dropna(how="any", subset=[TARGET, *FEATURES])
    return out


def chronological_split(df: DataFrame, keys: list[str], ts: str, train_frac: float = 0.8) -> DataFrame:
    """Adds ``n_complete``, ``position`` and ``is_train``: the first floor(frac*n) rows per series train."""
    w_all = Window.partitionBy(*keys)
    w_ord = Window.partitionBy(*keys).orderBy(ts)
    n = F.count(F.lit(1)).over(w_all)
    pos = F.row_number().over(w_ord)
    return (
        df.withColumn("n_complete", n)
        .withColumn("position", pos)
        .withColumn("n_train", F.floor(F.col("n_complete") * F.lit(train_frac)).cast("bigint"))
        .withColumn("is_train", F.col("position") <= F.col("n_train"))
    )


def lags(df: DataFrame, keys: list[str], ts: str, col: str, offsets: list[int]) -> DataFrame:
    """Adds ``<col>_lag<k>``: the value k rows earlier in each series."""
    w = Window.partitionBy(*keys).orderBy(ts)
    return df.select("*", *[F.lag(col, k).over(w).alias(f"{col}_lag{k}") for k in offsets])


def rolling_mean(df: DataFrame, keys: list[str], ts: str, col: str, n: int) -> DataFrame:
    """Adds ``<col>_mean<n>``: mean of the current and n - 1 earlier rows, NULL unless all n are present."""
    w = Window.partitionBy(*keys).orderBy(ts).rowsBetween(1 - n, 0)
    full = F.count(F.col(col)).over(w) == n
    return df.withColumn(f"{col}_mean{n}", F.when(full, F.avg(col).over(w)))


def lag_difference(df: DataFrame, keys: list[str], ts: str, col: str, n: int) -> DataFrame:
    """Adds ``<col>_diff<n>``: the value minus the one n rows earlier."""
    w = Window.partitionBy(*keys).orderBy(ts)
    return df.withColumn(f"{col}_diff{n}", F.col(col) - F.lag(col, n).over(w))


def wall_clock_hours(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` on the local wall clock, whatever the session time zone.

    Series hours are local wall-clock times; differencing them through an instant
    type would shift by an hour across daylight-saving changes of the session zone.
    """
    return F.date_diff(end.cast("date"), start.cast("date")) * 24 + F.hour(end) - F.hour(start)


def series_coverage(raw: DataFrame, keys: list[str], ts: str, received: str, min_gap: int) -> DataFrame:
    """Per series: span, hours present and missing, outages, copies and re-delivered hours.

    Reads raw deliveries, where rows equal in (keys, ts, received) are copies of one
    delivery and a later ``received`` for the same hour is a re-delivery.  An outage
    is a run of at least ``min_gap`` absent hours between two present ones.  Copies
    are counted map-side first (partial aggregation on (keys, ts, received)), so the
    raw rows are never shuffled by series key: a series with most of the deliveries
    is spread over tasks by hour and delivery.  Only the per-hour rows, at most one
    per series and hour, reach the per-series gap window.
    """
    narrow = raw.select(*keys, ts, received)
    versions = narrow.groupBy(*keys, ts, received).agg(F.count(F.lit(1)).alias("_rows"))
    hours = versions.groupBy(*keys, ts).agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_rows").alias("_rows")
    )
    w = Window.partitionBy(*keys).orderBy(ts)
    gap = wall_clock_hours(F.lag(ts).over(w), F.col(ts)) - 1
    hours = hours.withColumn("_gap", gap)
    out = hours.groupBy(*keys).agg(
        F.min(ts).alias("first_hour"),
        F.max(ts).alias("last_hour"),
        F.count(F.lit(1)).alias("hours_present"),
        F.count(F.when(F.col("_gap") >= min_gap, 1)).alias("outages"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_outage_hours"),
        F.sum("_rows").alias("deliveries"),
        (F.sum("_rows") - F.sum("_versions")).alias("copies"),
        F.count(F.when(F.col("_versions") > 1, 1)).alias("redelivered_hours"),
    )
    span = wall_clock_hours(F.col("first_hour"), F.col("last_hour")) + 1
    return out.select(
        *keys,
        "first_hour",
        "last_hour",
        span.cast("bigint").alias("span_hours"),
        "hours_present",
        (span - F.col("hours_present")).cast("bigint").alias("missing_hours"),
        (F.col("hours_present") / span).alias("coverage"),
        "outages",
        "longest_outage_hours",
        "deliveries",
        "copies",
        "redelivered_hours",
    )
