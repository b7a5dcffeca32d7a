"""Vectorised views of text columns for the classifiers: words by number, and structure statistics."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Words(NamedTuple):
    """The words of a batch: ``codes`` number the distinct ``words``; text i has codes[bounds[i]:bounds[i + 1]]."""

    words: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> Words:
    """Lower-case words between white space."""
    lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), bounds - bounds[0])


def per_text(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(owner, values, texts)


def _byte_kinds() -> np.ndarray:
    kind = np.zeros(256, np.uint8)  # letters and all bytes beyond ASCII
    kind[[c for c in range(128) if not chr(c).isalnum()]] = 1
    kind[[ord(c) for c in " \t\n\r\v\f"]] = 2
    kind[ord("0") : ord("9") + 1] = 3
    kind[ord("A") : ord("Z") + 1] = 4
    kind[[ord(c) for c in ".,;:'\"-()"]] = 5
    kind[[ord(c) for c in "!?"]] = 6
    kind[ord("\n")] = 7
    return kind


_KINDS = _byte_kinds()
STRUCTURE = [
    "symbols", "spaces", "digits", "capitals", "punctuation", "exclamations", "lines",
    "log_words", "word_length", "distinct", "repeated_next", "most_frequent",
]


def structure(texts: pa.Array, words: Words) -> np.ndarray:
    """One row per text: shares of byte kinds, length and repetition; an empty text has zeros."""
    data = pc.cast(pc.fill_null(texts, ""), pa.large_binary())
    sizes = pc.binary_length(data).to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    start = np.frombuffer(data.buffers()[1], np.int64)[data.offset] if len(data) else 0
    flat = np.frombuffer(data.buffers()[2] or b"", np.uint8)[start : start + (ends[-1] if len(ends) else 0)]
    kinds = _KINDS[flat]
    out = np.zeros((len(sizes), len(STRUCTURE)))
    for i in range(7):
        counted = np.concatenate([[0], np.cumsum(kinds == i + 1)])
        out[:, i] = (counted[ends] - counted[ends - sizes]) / np.maximum(sizes, 1)
    n = np.diff(words.bounds)
    some, owner = np.maximum(n, 1), words.owner
    out[:, 7] = np.log1p(n)
    out[:, 8] = np.minimum(sizes / some, 50)
    pairs = np.sort(owner << 32 | words.codes)
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.zeros(0, np.int64)
    counts, who = np.diff(np.append(first, len(pairs))), pairs[first] >> 32
    out[:, 9] = np.bincount(who, minlength=len(sizes)) / some
    same = (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])
    out[:, 10] = np.bincount(owner[1:][same], minlength=len(sizes)) / some
    most = np.zeros(len(sizes))
    np.maximum.at(most, who, counts)
    out[:, 11] = most / some
    return out


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` labelled documents outside the held-out fifth: text, label and a random ``draw`` in [0, 1).

    The chosen ids are broadcast; their number is bounded by ``rows``.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col(label).cast("int").alias("label"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    share = rows / max(rows, known.count())
    chosen = known.withColumn("draw", draw / share).where("draw < 1").dropDuplicates(["doc_id"])
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label", "draw")
