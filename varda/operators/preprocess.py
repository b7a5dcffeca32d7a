"""Preprocessing fitted on training rows: imputation, scaling, one-hot encoding, label codes.

``fit_design`` learns every statistic in a few aggregations over the training
rows and returns a small ``Design`` (fills, means, deviations, vocabularies: the
size of a model, not of the data).  ``Design.transform`` applies it to any frame
as plain column expressions plus an MLlib ``VectorAssembler``, so applying it is a
narrow, shuffle-free projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varda.functions.numeric import finite_or_null
from varda.operators.profile import exact_quantiles


def mean_fills(train: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Mean of the finite, non-NULL training values of each column."""
    row = train.agg(*[F.avg(finite_or_null(F.col(c).cast("double"))).alias(c) for c in cols]).collect()[0]
    return {c: row[c] for c in cols}


def median_fills(train: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of the finite, non-NULL training values of each column."""
    finite = train.select(*[finite_or_null(F.col(c).cast("double")).alias(c) for c in cols])
    q = exact_quantiles(finite, cols, [0.5], "column").collect()
    found = {r["column"]: r["q0"] for r in q}
    return {c: found.get(c) for c in cols}


def mode_fills(train: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-NULL training value of each column; ties go to the smallest value."""
    long = train.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column").agg(F.min_by("value", F.struct((-F.col("n")).alias("negn"), F.col("value"))).alias("mode"))
    found = {r["column"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def scale_stats(train: DataFrame, cols: Sequence[str], ddof: int = 0) -> dict[str, tuple[float | None, float]]:
    """(mean, deviation) of each column over non-NULL training values; a zero deviation reads as 1."""
    dev = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), dev(x).alias(f"s_{c}")]
    row = train.agg(*aggs).collect()[0]
    out = {}
    for c in cols:
        s = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if (s is None or s == 0.0) else s)
    return out


def vocabularies(train: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-NULL training values of each categorical column."""
    long = train.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column", "value")
    rows = long.where(F.col("value").isNotNull()).distinct().collect()
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        vocab[r["column"]].append(r["value"])
    return {c: sorted(v) for c, v in vocab.items()}


def fill(c: Column, value) -> Column:
    return c if value is None else F.coalesce(c, F.lit(value))


def standardized(c: Column, stats: tuple[float | None, float]) -> Column:
    mean, dev = stats
    if mean is None:
        return c.cast("double")
    return (c.cast("double") - F.lit(mean)) / F.lit(dev)


def one_hot_position(c: Column, vocab: Sequence[str]) -> Column:
    """0-based index of the value in the sorted vocabulary; NULL for unseen or NULL values."""
    if not vocab:
        return F.lit(None).cast("int")
    pos = F.array_position(F.array(*[F.lit(v) for v in vocab]), c.cast("string")).cast("int")
    return F.when(pos > 0, pos - F.lit(1))


def label_codes(df: DataFrame, label: str) -> dict:
    """Sorted distinct non-NULL labels -> 0..k-1 (k is small: one entry per class)."""
    values = sorted(r[0] for r in df.where(F.col(label).isNotNull()).select(label).distinct().collect())
    return {v: i for i, v in enumerate(values)}


@dataclass
class Design:
    """Fitted preprocessing: numeric block then one one-hot block per categorical column."""

    numeric: list[str]
    categorical: list[str]
    numeric_fill: dict[str, float | None] = field(default_factory=dict)
    scale: dict[str, tuple[float | None, float]] = field(default_factory=dict)
    mode: dict[str, str | None] = field(default_factory=dict)
    vocab: dict[str, list[str]] = field(default_factory=dict)

    @property
    def size(self) -> int:
        return len(self.numeric) + sum(len(self.vocab[c]) for c in self.categorical)

    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}={v}" for v in self.vocab[c]]
        return names

    def numeric_exprs(self) -> list[Column]:
        out = []
        for c in self.numeric:
            x = fill(finite_or_null(F.col(c).cast("double")), self.numeric_fill.get(c))
            out.append(F.coalesce(standardized(x, self.scale[c]), F.lit(0.0)).alias(f"_z_{c}"))
        return out

    def category_exprs(self) -> list[Column]:
        out = []
        for c in self.categorical:
            v = fill(F.col(c).cast("string"), self.mode.get(c))
            out.append(one_hot_position(v, self.vocab[c]).alias(f"_i_{c}"))
        return out

    def transform(self, df: DataFrame, keep: Sequence[str], output: str = "features") -> DataFrame:
        """Adds a sparse ``features`` vector; ``keep`` lists the columns to carry along.

        Categorical indexes go through an MLlib ``OneHotEncoder`` whose sizes are set
        to vocabulary + 1 with the last slot dropped, so an unseen value encodes as
        all zeros and vectors stay sparse however large a vocabulary is.
        """
        idx_cols = [f"_i_{c}" for c in self.categorical]
        staged = df.select(*keep, *self.numeric_exprs(), *self.category_exprs())
        for c in self.categorical:
            staged = staged.withColumn(f"_i_{c}", F.coalesce(F.col(f"_i_{c}"), F.lit(len(self.vocab[c]))).cast("double"))
        blocks = [f"_z_{c}" for c in self.numeric]
        if self.categorical:
            spark = df.sparkSession
            sizes = spark.createDataFrame(
                [tuple(float(len(self.vocab[c])) for c in self.categorical)], ", ".join(f"{i} double" for i in idx_cols)
            )
            encoder = OneHotEncoder(
                inputCols=idx_cols, outputCols=[f"_v_{c}" for c in self.categorical], dropLast=True
            ).fit(sizes)
            staged = encoder.transform(staged)
            blocks += [f"_v_{c}" for c in self.categorical]
        assembler = VectorAssembler(inputCols=blocks, outputCol=output, handleInvalid="keep")
        return assembler.transform(staged).select(*keep, output)

    def sparse_entries(self, df: DataFrame, key: str) -> DataFrame:
        """(key, position, name, value) for every non-zero entry of the feature vector."""
        staged = df.select(key, *self.numeric_exprs(), *self.category_exprs())
        entries = []
        for p, c in enumerate(self.numeric):
            entries.append(F.struct(F.lit(p).alias("position"), F.lit(c).alias("name"), F.col(f"_z_{c}").alias("value")))
        offset = len(self.numeric)
        for c in self.categorical:
            vocab = self.vocab[c]
            idx = F.col(f"_i_{c}")
            names = F.array(*[F.lit(f"{c}={v}") for v in vocab]) if vocab else F.array().cast("array<string>")
            entries.append(
                F.struct(
                    (F.lit(offset) + idx).alias("position"),
                    F.get(names, idx).alias("name"),
                    F.when(idx.isNotNull(), F.lit(1.0)).alias("value"),
                )
            )
            offset += len(vocab)
        out = staged.select(key, F.explode(F.array(*entries)).alias("e")).select(key, "e.*")
        return out.where(F.col("value").isNotNull() & (F.col("value") != 0.0))


def fit_design(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    numeric_strategy: str = "mean",
) -> Design:
    """Learn fills (mean or exact median), scaling of the filled values, modes and vocabularies."""
    numeric, categorical = list(numeric), list(categorical)
    fills = median_fills(train, numeric) if numeric_strategy == "median" else mean_fills(train, numeric)
    filled = train.select(*[fill(finite_or_null(F.col(c).cast("double")), fills[c]).alias(c) for c in numeric])
    scale = scale_stats(filled, numeric, ddof=0) if numeric else {}
    modes = mode_fills(train, categorical) if categorical else {}
    filled_cat = train.select(*[fill(F.col(c).cast("string"), modes[c]).alias(c) for c in categorical])
    vocab = vocabularies(filled_cat, categorical) if categorical else {}
    return Design(numeric, categorical, fills, scale, modes, vocab)
