"""Profiling and schema operators: describe, correlations, class shares, target detection.

Statistics are computed in one pass where possible (a single ``agg`` over all
columns).  Exact quantiles avoid the ``percentile`` aggregate, which buffers a
whole column in one task: values are bucketed by approximate boundaries, and only the
buckets holding the wanted order statistics are sorted, as distinct values with counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varda.functions.numeric import finite_or_null, safe_div

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def to_long(df: DataFrame, cols: Sequence[str], name_col: str = "column", value_col: str = "value") -> DataFrame:
    """Unpivot the given columns into (name, value DOUBLE) rows."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), name_col, value_col
    )


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], name_col: str = "column", buckets: int = 256
) -> DataFrame:
    """Exact quantiles by linear interpolation at position p*(n-1), one row per column.

    Returns ``name_col`` and ``q0``, ``q1``... in the order of ``probs``; NULL values
    are ignored and a column without values gives no row.  Values are bucketed by
    approximate per-column boundaries (MLlib ``Bucketizer``, a binary search per
    value), bucket sizes are counted, and of the buckets holding the wanted order
    statistics the distinct values are sorted with their counts, so a value that fills
    much of a column is one row there.
    """
    from pyspark.ml.feature import Bucketizer

    cols = list(cols)
    vals = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    steps = [i / buckets for i in range(1, buckets)]
    approx = vals.agg(*[F.percentile_approx(c, steps, 10000).alias(c) for c in cols]).collect()[0]
    splits = [[float("-inf"), *sorted(set(approx[c] or [])), float("inf")] for c in cols]
    bucket_cols = [f"_b{i}" for i in range(len(cols))]
    bucketed = Bucketizer(splitsArray=splits, inputCols=cols, outputCols=bucket_cols, handleInvalid="keep").transform(vals)
    pairs = F.array(*[F.struct(F.lit(c).alias("g"), F.col(c).alias("v"), F.col(b).cast("int").alias("b"))
                      for c, b in zip(cols, bucket_cols)])
    long_b = bucketed.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = long_b.groupBy("g", "b").agg(F.count(F.lit(1)).alias("cnt"), F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    before = Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy("g")
    stats = stats.withColumn("start", F.coalesce(F.sum("cnt").over(before), F.lit(0))).withColumn("n", F.sum("cnt").over(total))
    # Wanted ranks (0-based): floor and ceil of p*(n-1) for every probability.
    wants = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        wants.append(F.struct(F.lit(i).alias("i"), F.floor(pos).alias("r"), F.lit("lo").alias("side"), pos.alias("pos")))
        wants.append(F.struct(F.lit(i).alias("i"), F.ceil(pos).alias("r"), F.lit("hi").alias("side"), pos.alias("pos")))
    targets = stats.select("g", "b", "start", "cnt", "vmin", "vmax", F.explode(F.array(*wants)).alias("t")).where(
        (F.col("t.r") >= F.col("start")) & (F.col("t.r") < F.col("start") + F.col("cnt"))
    )
    targets = targets.select("g", "b", "start", "vmin", "vmax", "t.i", "t.r", "t.side", "t.pos").cache()
    const = targets.where(F.col("vmin") == F.col("vmax")).select("g", "i", "side", "pos", F.col("vmin").alias("val"))
    varied = targets.where(F.col("vmin") != F.col("vmax"))
    need = varied.select("g", "b").distinct()
    counted = long_b.join(F.broadcast(need), ["g", "b"], "left_semi").groupBy("g", "b", "v").agg(F.count(F.lit(1)).alias("c"))
    ranked = counted.withColumn("upto", F.sum("c").over(Window.partitionBy("g", "b").orderBy("v")))
    picked = ranked.join(F.broadcast(varied.select("g", "b", "start", "i", "r", "side", "pos")), ["g", "b"]).where(
        (F.col("r") - F.col("start") < F.col("upto")) & (F.col("r") - F.col("start") >= F.col("upto") - F.col("c"))
    )
    both = const.unionByName(picked.select("g", "i", "side", "pos", F.col("v").alias("val")))
    pivot = both.groupBy("g", "i").agg(
        F.first("pos").alias("pos"),
        F.max(F.when(F.col("side") == "lo", F.col("val"))).alias("lo"),
        F.max(F.when(F.col("side") == "hi", F.col("val"))).alias("hi"),
    )
    frac = F.col("pos") - F.floor("pos")
    pivot = pivot.withColumn("q", F.when(frac == 0, F.col("lo")).otherwise(F.col("lo") + (F.col("hi") - F.col("lo")) * frac))
    out = pivot.groupBy("g").agg(*[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))])
    return out.withColumnRenamed("g", name_col)


def describe_columns(df: DataFrame, cols: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """Per column: n, mean, sample stddev, min, exact q25/q50/q75, max over non-NULL values."""
    long_df = to_long(df, cols, name_col, "value")
    stats = long_df.groupBy(name_col).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75], name_col).select(
        name_col, F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], T.StructType([T.StructField(name_col, T.StringType())]))
    out = names.join(stats, name_col, "left").join(q, name_col, "left")
    return out.select(
        name_col,
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def correlation_long(df: DataFrame, cols: Sequence[str], a_name: str, b_name: str, digits: int = 3) -> DataFrame:
    """Pearson r of every ordered pair, over rows where both are non-NULL, rounded.

    NULL when fewer than two such rows exist or either column is constant there.
    Each row contributes one (pair, x, y) entry per unordered pair, and a grouped
    aggregation with map-side combining accumulates the co-moments per pair; the
    result is mirrored to both orders.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    entries = F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for k, (a, b) in enumerate(pairs)
    ])
    long = df.select(F.explode(entries).alias("e")).select("e.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = long.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    r = F.when(F.col("n") >= 2, safe_div(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    keyed = agg.select("k", F.round(r, digits).alias("r"))
    names = []
    for k, (a, b) in enumerate(pairs):
        names.append((k, a, b))
        if a != b:
            names.append((k, b, a))
    lookup = df.sparkSession.createDataFrame(names, f"k int, {a_name} string, {b_name} string")
    return lookup.join(keyed, "k", "left").select(a_name, b_name, "r")


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Count and share of every non-NULL label value (values compared exactly)."""
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", (F.col("n") / total).alias("share"))


def feasible_nu(shares: DataFrame, share_col: str = "share", factor: float = 0.9, lo: float = 0.01, hi: float = 0.5) -> DataFrame:
    """nu = factor x the smallest class share, clamped to [lo, hi]."""
    m = shares.agg(F.min(share_col).alias("min_share"))
    return m.select("min_share", F.least(F.greatest(F.col("min_share") * factor, F.lit(lo)), F.lit(hi)).alias("nu"))


def nullify(df: DataFrame, tokens: Sequence[str] = ("?",), non_finite: bool = True) -> DataFrame:
    """Whole-cell sentinel strings (exact, untrimmed) and NaN/+-Infinity become NULL."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)
        elif non_finite and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = finite_or_null(c)
        exprs.append(c.alias(f.name))
    return df.select(*exprs)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with every column present; a NaN in a floating column counts as missing."""
    conds = []
    for f in df.schema.fields:
        c = F.col(f.name)
        cond = c.isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(c)
        conds.append(cond)
    keep = conds[0]
    for c in conds[1:]:
        keep = keep & c
    return df.where(keep)


def clean_names(names: Sequence[str]) -> list[tuple[int, str, str, str]]:
    """(position, original, trimmed, lowered) for every name; fails on a collision."""
    rows = []
    seen: dict[str, str] = {}
    for i, n in enumerate(names, start=1):
        trimmed = n.strip()
        lowered = trimmed.lower()
        if lowered in seen:
            raise ValueError(f"column names {seen[lowered]!r} and {n!r} collide after cleaning")
        seen[lowered] = n
        rows.append((i, n, trimmed, lowered))
    return rows


def pick_by_keywords(names: Sequence[str], required: Sequence[str], any_of: Sequence[str] = ()) -> str:
    """The last column whose cleaned name holds every required keyword and one of ``any_of``."""
    found = None
    for n in names:
        key = n.strip().lower()
        if all(k in key for k in required) and (not any_of or any(k in key for k in any_of)):
            found = n
    if found is None:
        raise ValueError(f"no column matches keywords {list(required)} / {list(any_of)}")
    return found


def column_roles(schema: T.StructType, target: str, drop: Sequence[str] = ()) -> list[tuple[int, str, str]]:
    """(position, name, role) with role target, dropped, numeric or categorical."""
    names = [f.name for f in schema.fields]
    if target not in names:
        raise ValueError(f"target column {target!r} is missing")
    out = []
    for i, f in enumerate(schema.fields, start=1):
        if f.name == target:
            role = "target"
        elif f.name in drop:
            role = "dropped"
        elif is_numeric(f.dataType):
            role = "numeric"
        else:
            role = "categorical"
        out.append((i, f.name, role))
    return out


def detect_target(
    df: DataFrame, candidates: Sequence[str], markers: Sequence[str]
) -> tuple[str, str]:
    """(column, rule): first candidate name present, else the first column by a value heuristic.

    The heuristic needs at least one non-NULL value, 2 or 3 distinct non-NULL values,
    and one of the markers in those values joined as lower-case text.  One aggregation
    measures every column: a capped distinct set (at most 4 values kept) per column.
    """
    lower = {f.name.lower(): f.name for f in reversed(df.schema.fields)}
    for cand in candidates:
        if cand.lower() in lower:
            return lower[cand.lower()], "name"
    names = [f.name for f in df.schema.fields]
    # Exact distinct counts first; values are collected only for columns with at most
    # three of them, which bounds what reaches the driver.
    aggs = []
    for i, n in enumerate(names):
        s = F.col(n).cast("string")
        aggs.append(F.count_distinct(s).alias(f"d{i}"))
    counts = df.agg(*aggs).collect()[0]
    short = [i for i, n in enumerate(names) if 2 <= counts[f"d{i}"] <= 3]
    if short:
        vals = df.agg(*[F.collect_set(F.col(names[i]).cast("string")).alias(f"v{i}") for i in short]).collect()[0]
        for i in short:
            text = "|".join(sorted(str(x).lower() for x in vals[f"v{i}"]))
            if any(m in text for m in markers):
                return names[i], "values"
    raise ValueError("no column qualifies as the target")
