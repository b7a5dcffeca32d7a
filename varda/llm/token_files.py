"""Flat token files: the ids of a corpus as unsigned integers, with 64-bit document offsets.

Documents are dealt into ranges of doc_id; each task encodes its range and writes three
flat files: ``tokens-N`` (unsigned 16-bit ids, 32-bit for larger vocabularies),
``offsets-N`` (64-bit starts of its documents within the file, and the end) and
``doc_ids-N``.  An index table holds one row per range, with the number of tokens and
documents before it from prefix sums.  Readers map the files into memory.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varda.llm.tokens import default_tokenizer, slices, text_encoder
from varda.session import new_output_path, ship_package, write_and_reload
from varda.sources.tables import read_table

NULL_ID = np.iinfo(np.int64).min


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The folder's file system and the path in it; a plain path is a mounted shared folder."""
    return fs.FileSystem.from_uri(re.sub("^/+", "/", folder))


def _write(store: fs.FileSystem, path: str, arrays: Iterator[np.ndarray]) -> None:
    """Write under a name of this attempt, then move: a repeated task replaces the file with an equal one."""
    attempt = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(attempt) as out:
        for a in arrays:
            out.write(np.ascontiguousarray(a).data)
    store.move(attempt, path)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``documents`` (doc_id, text) in ascending doc_id order; returns the index of the files.

    Index columns: part, dtype, documents, tokens, first_document, first_token.  A null text
    is an empty document (only its end id); a null doc_id sorts first and is stored as the
    smallest 64-bit integer; documents with equal ids keep separate entries.  An empty table
    gives an empty index.  ``folder`` must be new and visible to every executor.
    """
    spark = documents.sparkSession
    ship_package(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        dtype = "<u2" if encoder.vocab_size <= 1 << 16 else "<u4"
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        ids, starts, end = [], [np.zeros(1, np.int64)], 0

        def tokens() -> Iterator[np.ndarray]:
            nonlocal end
            for batch in slices(batches, "text"):
                found, offsets = encoder.encode(batch.column("text"), end_id)
                ids.append(batch.column("doc_id").fill_null(NULL_ID).to_numpy())
                starts.append(offsets[1:] + end)
                end += len(found)
                yield found.astype(dtype)

        _write(store, f"{root}/tokens-{part:06d}", tokens())
        if ids:
            _write(store, f"{root}/offsets-{part:06d}", iter(starts))
            _write(store, f"{root}/doc_ids-{part:06d}", iter(ids))
            row = {"part": [part], "dtype": [dtype], "documents": [sum(map(len, ids))], "tokens": [end]}
            yield pa.RecordBatch.from_pydict(row, schema=pa.schema(
                [("part", pa.int64()), ("dtype", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]
            ))

    ordered = (
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    files = write_and_reload(
        ordered.mapInArrow(write, "part long, dtype string, documents long, tokens long"), spark, "token-index"
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumns(
        {
            "first_document": F.coalesce(F.sum("documents").over(before), F.lit(0)),
            "first_token": F.coalesce(F.sum("tokens").over(before), F.lit(0)),
        }
    )


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)


def read_token_files(spark: SparkSession, index: DataFrame, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start (tokens before it), n_tokens, ids_crc32."""
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            name = f"{row['part']:06d}"
            tokens = _mapped(store, f"{root}/tokens-{name}", row["dtype"])
            offsets = _mapped(store, f"{root}/offsets-{name}", "<i8")
            ids = _mapped(store, f"{root}/doc_ids-{name}", "<i8")
            for a in range(0, len(ids), 10_000):
                some, at = np.array(ids[a : a + 10_000]), np.array(offsets[a : a + 10_001])
                crc = [zlib.crc32(tokens[x:y].astype("<u4")) for x, y in zip(at, at[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(some, mask=some == NULL_ID),
                        pa.array(at[:-1] + row["first_token"]),
                        pa.array(np.diff(at)),
                        pa.array(crc, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = max(1, index.count())
    return index.repartition(files, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files (end id 2) in the shared work folder and read them back."""
    folder = new_output_path(spark, "tokens")
    index = write_token_files(read_table(spark, tables_dir, "documents"), folder, default_tokenizer(), end_id=2)
    return read_token_files(spark, index, folder)
