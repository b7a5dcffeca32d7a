"""Seeded synthetic point sets (Gaussian blobs, two moons) for clustering experiments.

Rows come from ``spark.range`` and every random number is a hash of (seed, id,
stream), turned into a normal deviate with the Box-Muller transform, so a data set
depends only on its parameters, never on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCALE = float(2**53)


def uniform(seed: int, stream: int) -> Column:
    """A uniform deviate in (0, 1) from the row id, the seed and a stream number."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), F.col("id"))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_SCALE)


def normal(seed: int, stream: int) -> Column:
    """A standard normal deviate (Box-Muller on two hashed uniforms)."""
    u1, u2 = uniform(seed, 2 * stream), uniform(seed, 2 * stream + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def make_blobs(spark: SparkSession, n: int, centers: Sequence[Sequence[float]], stds: Sequence[float], seed: int = 42) -> DataFrame:
    """n points in isotropic Gaussian clusters; point i belongs to centre i mod k."""
    k, d = len(centers), len(centers[0])
    base = spark.range(n).withColumn("label", (F.col("id") % k).cast("int"))
    cols = []
    for j in range(d):
        centre = F.element_at(F.array(*[F.lit(float(c[j])) for c in centers]), F.col("label") + 1)
        spread = F.element_at(F.array(*[F.lit(float(s)) for s in stds]), F.col("label") + 1)
        cols.append((centre + spread * normal(seed, j)).alias(f"x{j}"))
    return base.select("id", "label", *cols)


def make_moons(spark: SparkSession, n: int, noise: float = 0.05, seed: int = 42) -> DataFrame:
    """Two interleaved half circles with Gaussian noise; label 0 the upper, 1 the lower moon."""
    n_out = n // 2
    base = spark.range(n).withColumn("label", F.when(F.col("id") < n_out, 0).otherwise(1))
    upper = F.col("label") == 0
    i = F.when(upper, F.col("id")).otherwise(F.col("id") - n_out).cast("double")
    count = F.when(upper, F.lit(max(n_out - 1, 1))).otherwise(F.lit(max(n - n_out - 1, 1))).cast("double")
    t = F.lit(math.pi) * i / count
    x = F.when(upper, F.cos(t)).otherwise(F.lit(1.0) - F.cos(t))
    y = F.when(upper, F.sin(t)).otherwise(F.lit(0.5) - F.sin(t))
    return base.select("id", "label", (x + F.lit(noise) * normal(seed, 0)).alias("x0"), (y + F.lit(noise) * normal(seed, 1)).alias("x1"))
