"""Archive JSON payloads with parallel hourly arrays -> one row per hour, plus a quarantine.

A payload is a JSON object whose ``hourly`` member holds a ``time`` array of local
``YYYY-MM-DDTHH:MM`` texts and one array per measure.  Parsing, validation and
flattening are SQL expressions (``from_json``, ``arrays_zip``, ``inline``), so the
job scales with the number of payloads and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def _hourly_schema(measures: Sequence[str]) -> T.StructType:
    fields = [T.StructField("time", T.ArrayType(T.StringType()))]
    fields += [T.StructField(m, T.ArrayType(T.DoubleType())) for m in measures]
    return T.StructType([T.StructField("hourly", T.StructType(fields))])


def parse_time(text: Column) -> Column:
    """The text as TIMESTAMP_NTZ when it is a real wall-clock ``YYYY-MM-DDTHH:MM``, else NULL."""

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(
        text.rlike(TIME_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0)),
    )


def validate(payloads: DataFrame, payload_col: str, measures: Sequence[str]) -> DataFrame:
    """Adds ``_h`` (the parsed hourly struct) and ``reason`` (NULL when the payload is valid)."""
    parsed = payloads.withColumn("_j", F.from_json(F.col(payload_col), _hourly_schema(measures)))
    h = F.col("_j.hourly")
    times = h.getField("time")
    bad_time = F.exists(times, lambda t: parse_time(t).isNull())
    missing = None
    short = None
    for m in measures:
        arr = h.getField(m)
        miss = arr.isNull()
        wrong = F.size(arr) != F.size(times)
        missing = miss if missing is None else (missing | miss)
        short = wrong if short is None else (short | wrong)
    reason = (
        F.when(F.try_parse_json(F.col(payload_col)).isNull(), F.lit("unparsable"))
        .when(h.isNull(), F.lit("no_hourly"))
        .when(times.isNull(), F.lit("no_time"))
        .when(bad_time, F.lit("bad_time"))
        .when(missing, F.lit("missing_measure"))
        .when(short, F.lit("length_mismatch"))
    )
    return parsed.withColumn("reason", reason).withColumn("_h", h).drop("_j")


def unnest_hourly(payloads: DataFrame, keys: Sequence[str], payload_col: str, measures: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): one row per hour of every valid payload; invalid payload ids with a reason."""
    checked = validate(payloads, payload_col, measures)
    quarantine = checked.where(F.col("reason").isNotNull()).select(*keys, "reason")
    valid = checked.where(F.col("reason").isNull())
    zipped = F.arrays_zip(F.col("_h.time").alias("time"), *[F.col(f"_h.{m}").alias(m) for m in measures])
    rows = valid.select(*keys, F.inline(zipped))
    return rows.select(*keys, parse_time(F.col("time")).alias("ts"), *measures), quarantine
