"""Exact deduplication of texts by Grace hashing.

Each input task first collapses the copies it holds, so a text shared by a large part of
the corpus leaves each task once.  The remaining texts are dealt by hash to tasks; there
they are partitioned again, into spill files and by further hash digits, until a bucket
fits an open-addressing table (a dict) that compares complete texts.  Members learn their
group through the leader that stood for them.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.llm.tokens import slices
from varda.session import ship_package, write_and_reload
from varda.sources.tables import read_table

TABLE_BYTES = 64 << 20
_FAN_OUT = 16
_LAST = (1 << 63) - 1  # stands for a null doc_id, which is kept only among nulls

_ROWS = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "row", "leader", "members")] + [("digest", pa.string()), ("text", pa.string())]
)
_GROUPS = pa.schema([(c, pa.int64()) for c in ("leader", "keep_id", "keep_row", "group_size")])


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in schema)


def _collapse(batches: Iterable[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row per document naming its leader, and one per leader with text, smallest id and count.

    A full table is emitted and begun anew, which at worst gives a text several leaders.
    """
    row = TaskContext.get().partitionId() << 40
    table: dict[str, list] = {}  # text: [doc_id, row, leader, members, digest]
    held = 0

    def leaders() -> Iterator[pa.RecordBatch]:
        texts = list(table)
        for i in range(0, len(texts), 1000):
            some = texts[i : i + 1000]
            columns = [*zip(*(table[t] for t in some), strict=True), some]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ROWS, strict=True)], schema=_ROWS)

    for batch in slices(batches, "text", 4_000_000):
        members = []
        ids = batch.column("doc_id").fill_null(_LAST).to_pylist()
        for text, doc, digest in zip(batch.column("text").to_pylist(), ids, batch.column("digest").to_pylist(), strict=True):
            known = table.get(text)
            if known is None:
                known = table[text] = [doc, row, row, 0, digest]
                held += len(text) + 200
            known[0], known[1] = min((known[0], known[1]), (doc, row))
            known[3] += 1
            members.append((doc, row, known[2], None, digest, None))
            row += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*members, strict=True), _ROWS, strict=True)], schema=_ROWS
        )
        if held > table_bytes:
            yield from leaders()
            table.clear()
            held = 0
    yield from leaders()


def _group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups of one bucket, from a table that compares complete texts."""
    table: dict[str, list] = {}  # text: [(doc_id, row) that stays, group size]
    found = []
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("text", "leader", "doc_id", "row", "members"))
        for text, leader, doc, row, members in zip(*columns, strict=True):
            group = table.setdefault(text, [(doc, row), 0])
            group[0] = min(group[0], (doc, row))
            group[1] += members
            found.append((leader, group))
    rows = [(leader, *group[0], group[1]) for leader, group in found]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], schema=_GROUPS)


def _spilled(path: str) -> Iterator[pa.RecordBatch]:
    with pa.OSFile(path) as file, pa.ipc.open_stream(file) as stream:
        yield from stream


def grace_groups(batches: Iterable[pa.RecordBatch], table_bytes: int, folder: str, level: int = 0) -> Iterator[pa.RecordBatch]:
    """Group the leaders in ``batches`` by complete text.

    More than ``table_bytes`` are dealt to spill files by hex digit ``level`` of the digest,
    and each file is grouped in turn.  A file with one digest can't be split further and
    needn't be: its copies share one entry of the table.
    """
    held, size, rest = [], 0, iter(batches)
    for batch in rest:
        held.append(batch)
        size += batch.nbytes
        if size > table_bytes:
            break
    else:
        yield from _group(held)
        return
    paths = [os.path.join(folder, f"{level}-{digit:x}") for digit in range(_FAN_OUT)]
    files = [pa.OSFile(path, "wb") for path in paths]
    writers = [pa.ipc.new_stream(file, held[0].schema) for file in files]
    digests: list[set[str]] = [set() for _ in paths]
    for source in (held, rest):
        for batch in source:
            digit = pc.utf8_slice_codeunits(batch.column("digest"), level, level + 1)
            for i, writer in enumerate(writers):
                some = batch.filter(pc.equal(digit, f"{i:x}"))
                writer.write_batch(some)
                if len(digests[i]) < 2:
                    digests[i].update(some.column("digest").unique().to_pylist())
    held.clear()
    for out in (*writers, *files):
        out.close()
    for path, found in zip(paths, digests, strict=True):
        if len(found) == 1:
            yield from _group(_spilled(path))
        else:
            yield from grace_groups(_spilled(path), table_bytes, folder, level + 1)
        os.remove(path)


def exact_duplicates(documents: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Find equal texts in ``documents`` (doc_id, text): one row per document.

    Columns: doc_id, keep_id (the smallest doc_id of its group), group_size, kept,
    text_sha256 (of the normalised text).  Texts are equal when they are after
    normalisation, so null and empty texts form one group.  Exactly one
    row of a group is kept, also where a doc_id repeats; a null doc_id gives way to any
    other.  An empty table gives no rows.  Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _collapse(batches, table_bytes)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tempfile.mkdtemp(prefix="grace-")
        try:
            yield from grace_groups(slices(batches, "text"), table_bytes, folder)
        finally:
            shutil.rmtree(folder)

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), normalised(F.col("text")).alias("text"))
    hashed = texts.select("doc_id", "text", F.sha2("text", 256).alias("digest"))
    rows = write_and_reload(hashed.mapInArrow(collapse, _ddl(_ROWS)), spark, "texts")
    groups = rows.where("members is not null").repartition("digest").mapInArrow(group, _ddl(_GROUPS))
    members = rows.where("members is null").select("doc_id", "row", "leader", "digest")
    doc_id, keep_id = (F.nullif(F.col(c), F.lit(_LAST)).alias(c) for c in ("doc_id", "keep_id"))
    return members.join(groups, "leader").select(
        doc_id, keep_id, "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def corpus_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
