"""From raw documents to packed training sequences.

Low-quality documents go first, then exact and near copies; the sources are mixed by
weight and the result is packed into sequences.  Each stage takes (spark, docs, tables_dir)
and all rows that the stage before it kept; ``tables_dir`` holds the labels to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.llm.exact_dedup import exact_duplicates, normalised
from varda.llm.mixing import mix_sources
from varda.llm.near_dedup import near_duplicates
from varda.llm.packing import pack_documents
from varda.llm.quality import quality_column, train_quality_model
from varda.llm.tokens import default_tokenizer
from varda.session import write_and_reload
from varda.sources.tables import read_table


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row, stored so that each read finds the same numbers."""
    return write_and_reload(docs.withColumn("_row", F.monotonically_increasing_id()), spark, "rows")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a quality score of at least 0.3."""
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_column(spark, F.col("text"), model) >= 0.3)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, also where several rows share a doc_id or have none."""

    def keys(digest: Column) -> list[Column]:
        doc_id = F.col("doc_id").cast("bigint")
        return [F.coalesce(doc_id, F.lit(0)).alias("_id"), doc_id.isNull().alias("_unnamed"), digest.alias("_digest")]

    names = ["_id", "_unnamed", "_digest"]
    kept = exact_duplicates(docs).where("kept").select(keys(F.col("text_sha256")))
    told = docs.select("*", *keys(F.sha2(normalised(F.col("text")), 256)))
    return told.join(kept, names, "left_semi").dropDuplicates(names).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest doc_id."""
    rows = _numbered(spark, docs)
    classes = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))["_row"]
    kept = classes.join(rows.select("_row", "doc_id"), "_row").groupBy("class_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Whole documents as often as the mix takes them; each shard's share ends at the nearest document end."""
    rows = _numbered(spark, docs)
    drawn = rows.select(F.col("_row").alias("doc_id"), "text", "source", F.xxhash64("doc_id", "text").alias("draw"))
    times = F.col("copies") + F.when((F.col("words") > 0) & (2 * F.col("words") >= F.col("size")), 1).otherwise(0)
    taken = mix_sources(drawn, draw="draw").select(F.col("doc_id").alias("_row"), times.cast("int").alias("_times")).where("_times > 0")
    return rows.join(taken, "_row").withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, tables_dir), spark, "stage")
    return docs
