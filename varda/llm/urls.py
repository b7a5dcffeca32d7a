"""URL filtering: host and path rules, and boosted trees for the addresses no rule covers.

The trees learn from the addresses that the rules do decide, and see lexical features only:
lengths, path depth, digits, entropy, parameters, and how often addresses with the same
host suffix are blocked.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.sources.tables import read_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TRAIN_ROWS = 20_000
FEATURES = ["length", "host_length", "host_labels", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "suffix_rate"]


def _part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))


def matching_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule whose host is the address's host or a parent of it, and whose path begins its path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        inside = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits.append(F.when(inside & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    bits = F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0),
        lambda total, c: total + F.when(c == "", 0.0).otherwise(_surprise(size - F.length(F.replace(text, c, F.lit(""))), size)),
    )
    return F.when(size > 0, bits).otherwise(0.0)


def _surprise(count: Column, size: Column) -> Column:
    return -(count / size) * F.log2(F.greatest(count, F.lit(1)) / size)


def _lexical(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns(
        {
            "length": F.length(url),
            "host_length": F.length("host"),
            "host_labels": F.size(F.split("host", r"\.")),
            "depth": F.regexp_count("path", F.lit("/[^/]")),
            "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
            "entropy": _entropy(url),
            "parameters": F.regexp_count(url, F.lit("[?&][^?&#=]+=")),
            "hyphens": F.regexp_count("host", F.lit("-")),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Allow or block every address of ``pages`` (page_id, url).

    Returns page_id, host, path, rule and verdict, and ``block_score``, the trees' chance of
    a block.  A rule decides where one fits, the trees elsewhere.  They are fitted on about
    ``train_rows`` addresses that rules decide; without any, the rest is allowed.  Null
    addresses and those without ``://`` have an empty host and path and are judged by their
    features; repeated rows get equal verdicts; an empty table gives no rows.
    """
    parts = pages.select("page_id", F.col("url").cast("string").alias("url")).select(
        "page_id", "url", F.translate(_part(1), string.ascii_uppercase, string.ascii_lowercase).alias("host"), _part(2).alias("path")
    )
    judged = parts.withColumn("rule", matching_rule(rules))
    ruled = F.create_map(*(F.lit(x) for item in rules.items() for x in item))[F.col("rule")]
    known = _lexical(judged).withColumn("label", F.when(F.col("rule").isNotNull(), (ruled == "block").cast("double")))
    suffixes = known.where("label is not null").groupBy("suffix").agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_rate"), F.count("*").alias("known")
    )
    rated = known.join(suffixes.drop("known"), "suffix", "left").fillna(0.5, ["suffix_rate"])
    labelled = suffixes.agg(F.coalesce(F.sum("known"), F.lit(0))).collect()[0][0]
    verdict = F.coalesce(ruled, F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    if labelled:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated)
        draw = F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 30)) < (1 << 30) * min(1.0, train_rows / labelled)
        sample = vectors.where(F.col("label").isNotNull() & draw).select("features", "label")
        model = GBTClassifier(maxIter=20, maxDepth=4, seed=0).fit(sample)
        scored = model.transform(vectors).withColumn("block_score", vector_to_array("probability")[1])
    else:
        scored = rated.withColumn("block_score", F.lit(0.0))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on the address of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
