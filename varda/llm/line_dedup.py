"""Lines that repeat across documents: each stays in the first document that holds it.

Every line long enough to matter becomes a 128-bit hash with its document and position.
These are dealt in ranges and sorted, so that a line's occurrences follow one another,
first document first, even where a common line fills many ranges.  A task streams over them
and remembers only the first holder of the current line.  The result is a compressed bitmap
for each document that loses lines; texts don't travel until it is applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.llm.tokens import slices
from varda.session import ship_package, write_and_reload
from varda.sources.tables import read_table

LEAST_CHARS = 10
_WHITE = " \t\n\v\f\r"
_LINE = ["a", "b"]  # the two halves of a line's hash
_HOLDER = ["doc", "text_id"]
_PLACES = ", ".join(f"{c} long" for c in (*_LINE, *_HOLDER, "line"))


def _holder() -> list[Column]:
    """What tells documents apart: doc_id, null after all others, and a hash of the text."""
    last = F.lit(np.iinfo(np.int64).max)
    return [F.coalesce(F.col("doc_id").cast("bigint"), last).alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id")]


def _hashed_lines(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        lists = pc.split_pattern(pc.fill_null(batch.column("text"), ""), "\n")
        bounds = lists.offsets.to_numpy().astype(np.int64)
        keys = pc.ascii_lower(pc.ascii_trim(lists.values.slice(bounds[0], bounds[-1] - bounds[0]), characters=_WHITE))
        owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        place = np.arange(len(owner)) - (bounds[:-1] - bounds[0])[owner]
        long = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), least_chars).to_numpy(zero_copy_only=False))
        coded = keys.take(pa.array(long)).dictionary_encode()
        hashes = np.frombuffer(b"".join(xxhash.xxh3_128_digest(k) for k in coded.dictionary.to_pylist()), "<i8").reshape(-1, 2)
        found = hashes[coded.indices.to_numpy(zero_copy_only=False)]
        columns = [found[:, 0], found[:, 1], *(batch.column(c).to_numpy()[owner[long]] for c in _HOLDER), place[long]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[*_LINE, *_HOLDER, "line"])


def _later_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of sorted lines outside the first document that holds them.

    The first line of a range may have begun in an earlier range.  So its places in the
    first document seen here are returned too, with the line's hash, and so are the first
    holders of the range's first and last line, without a place.
    """
    names = [*_LINE, *_HOLDER, "line"]
    head = line = holder = None  # the range's first line, the current line and its first holder
    edges = []
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, doc, text, place = (batch.column(c).to_numpy() for c in names)
        if line is None:
            head = line = (a[0], b[0])
            holder = (doc[0], text[0])
            edges.append((*line, *holder))
        new = np.append((a[0], b[0]) != line, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        run = np.cumsum(new)
        first_doc, first_text = (np.append(now, c[new])[run] for now, c in zip(holder, (doc, text), strict=True))
        own = (doc == first_doc) & (text == first_text)
        unsure = own & (a == head[0]) & (b == head[1])
        told = ~own | unsure
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c[told], mask=~unsure[told]) for c in (a, b)), *(pa.array(c[told]) for c in (doc, text, place))], names=names
        )
        line, holder = (a[-1], b[-1]), (first_doc[-1], first_text[-1])
    if line is not None:
        edges.append((*line, *holder))
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in zip(*edges, strict=True)), pa.nulls(2, pa.int64())], names=names)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch.column("lines"):
            at = lines.values.to_numpy()
            keep = np.ones(8 * (at.max() // 8 + 1), bool)
            keep[at] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _HOLDER), pa.array(maps, pa.binary())], names=[*_HOLDER, "keep"])


def keep_bitmaps(documents: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Which lines of ``documents`` (doc_id, text) stay: one row per document that loses any.

    Lines are compared without white space at their ends and without case of A-Z; those of
    fewer than ``least_chars`` characters always stay.  Returns doc, text_id (see
    ``drop_repeated_lines``) and keep: a compressed bitmap, one bit per line up to the last
    byte with a dropped one.
    """
    spark = documents.sparkSession
    ship_package(spark)
    lines = write_and_reload(
        documents.select(*_holder(), F.col("text").cast("string")).mapInArrow(lambda b: _hashed_lines(b, least_chars), _PLACES), spark, "lines"
    )
    order = [*_LINE, *_HOLDER, "line"]
    places = write_and_reload(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_later_places, _PLACES), spark, "later-lines")
    holder = F.struct(*_HOLDER)
    first = places.where("line is null").groupBy(_LINE).agg(F.min(holder).alias("first"))
    unsure = places.where("a is not null and line is not null").join(first, _LINE).where(holder != F.col("first"))
    dropped = places.where("a is null").select(*_HOLDER, "line").unionByName(unsure.select(*_HOLDER, "line"))
    return dropped.groupBy(_HOLDER).agg(F.collect_set("line").alias("lines")).mapInArrow(_bitmaps, "doc long, text_id long, keep binary")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = []
        for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist(), strict=True):
            n = text.count("\n") + 1
            if keep is None:
                rows.append((n, 0, text))
                continue
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
            dropped = set(np.flatnonzero(bits[:n] == 0).tolist())
            rows.append((n, len(dropped), "\n".join(line for i, line in enumerate(text.split("\n")) if i not in dropped)))
        n, dropped, texts = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
            names=["doc_id", "n_lines", "n_dropped", "text"],
        )


def drop_repeated_lines(documents: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``documents`` (doc_id, text) without the lines that an earlier document holds.

    Returns doc_id, n_lines (before), n_dropped and text (the lines that stay, joined by line
    feeds), one row per document.  A line stays in every place of the document with the
    smallest doc_id.  A null text is an empty one: one empty line.  Rows without a doc_id
    come last.  Rows that repeat a doc_id with another text are documents of their own, in
    order of a hash of the text (``text_id``); fully repeated rows are one document and keep the same
    lines.  An empty table gives no rows.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *_holder())
    told = texts.join(keep_bitmaps(documents, least_chars), _HOLDER, "left").select("doc_id", "text", "keep")
    return told.mapInArrow(_apply, "doc_id long, n_lines long, n_dropped long, text string")


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document loses, and the hash of the text that stays."""
    cleaned = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
