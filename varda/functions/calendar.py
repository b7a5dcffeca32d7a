"""Calendar parts and cyclic encodings of wall-clock timestamps."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_PI = 2.0 * math.pi


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Hour 0-23, day of year 1-366 and month 1-12 of a wall-clock timestamp."""
    return {"hour": F.hour(ts), "day": F.dayofyear(ts), "month": F.month(ts)}


def cyclic_encode(value: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*value/period, with no offset."""
    angle = F.lit(TWO_PI) * value.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def cyclic_calendar(ts: Column) -> dict[str, Column]:
    """The six calendar features: hour over 24, day of year over 365, month over 12."""
    parts = calendar_parts(ts)
    sh, ch = cyclic_encode(parts["hour"], 24)
    sd, cd = cyclic_encode(parts["day"], 365)
    sm, cm = cyclic_encode(parts["month"], 12)
    return {"sin_hour": sh, "cos_hour": ch, "sin_day": sd, "cos_day": cd, "sin_month": sm, "cos_month": cm}
