"""Packing tokenised documents into sequences of a fixed capacity.

Only lengths decide how pieces share a sequence, and there are at most ``capacity`` of
them.  So the corpus is reduced to a histogram of lengths, the packing is searched on that
histogram by bin completion, and each piece then finds its place by its rank among the
pieces of its length.  No task and not the driver ever holds more than the histogram.
"""

from __future__ import annotations

import logging
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varda.llm.tokens import default_tokenizer, slices, text_encoder
from varda.session import ship_package, write_and_reload
from varda.sources.tables import read_table

Filling = tuple[int, ...]
logger = logging.getLogger(__name__)


def _best_fit(counts: list[int], capacity: int) -> list[tuple[int, Filling]]:
    """Best-fit decreasing over a histogram: (number of sequences, lengths in each)."""
    rooms: dict[int, list[tuple[int, Filling]]] = {}
    for length in range(capacity, 0, -1):
        left = counts[length]
        for room in sorted(r for r in rooms if r >= length):
            while left and rooms[room]:
                n, filling = rooms[room].pop()
                used = min(n, left)
                if n > used:
                    rooms[room].append((n - used, filling))
                rooms.setdefault(room - length, []).append((used, (*filling, length)))
                left -= used
        while left:  # each new sequence takes as many pieces of this length as fit
            each = min(left, capacity // length)
            n = left // each
            rooms.setdefault(capacity - each * length, []).append((n, (length,) * each))
            left -= n * each
    return [x for same in rooms.values() for x in same]


def _sums(counts: list[int], lengths: list[int], total: int, steps: list[float]) -> Iterator[Filling]:
    """Fillings of exactly ``total`` from ``lengths`` (descending), the largest lengths first.

    Equal pieces are taken together, so the depth is the number of different lengths.
    """
    reach = sum(counts[x] * x for x in lengths)
    for i, length in enumerate(lengths):
        if reach < total:
            return
        for n in range(min(counts[length], total // length), 0, -1):
            steps[0] -= 1
            if steps[0] < 0:
                return
            left = total - n * length
            if not left:
                yield (length,) * n
                continue
            for rest in _sums(counts, [x for x in lengths[i + 1 :] if x <= left], left, steps):
                yield (length,) * n + rest
        reach -= counts[length] * length


def _dominated(filling: Filling, counts: list[int], room: int) -> bool:
    """Whether a piece left out could take the place of some of the ``filling``, as it is no shorter."""
    one = several = left_out = 0  # bit x: a piece, or the sum of two or more, of length x
    for length in filling:
        several |= (several | one) << length
        one |= 1 << length
    for length in range(1, room + 1):
        if counts[length] and counts[length] > filling.count(length):
            left_out |= 1 << length
    slack = room - sum(filling)
    return any(left_out & (several << more | (one << more if more else 0)) for more in range(slack + 1))


def _fillings(counts: list[int], room: int, waste: int, steps: list[float]) -> Iterator[Filling]:
    """Undominated ways to fill ``room`` with at most ``waste`` left over, the fullest first.

    A single piece dominates every filling that is no longer than it, so the search ends
    with the longest piece that fits.
    """
    lengths = [x for x in range(room, 0, -1) if counts[x]]
    for total in range(room, max(room - waste, 0) - 1, -1):
        steps[0] -= 1
        if total == 0:
            if not lengths:
                yield ()
        elif counts[total]:
            yield (total,)
            return
        else:
            for filling in _sums(counts, [x for x in lengths if x < total], total, steps):
                steps[0] -= len(filling) + room // 16
                if not _dominated(filling, counts, room):
                    yield filling
        if steps[0] < 0:
            return


def complete_bins(histogram: dict[int, int], capacity: int, effort: float = 1_000_000) -> list[tuple[int, Filling]]:
    """Pack ``histogram`` (length: pieces) into few sequences: [(number of sequences, lengths in each)].

    Branch and bound by bin completion.  Each step takes the longest remaining piece and
    branches over the undominated fillings of the room beside it; a filling is repeated as
    often as the pieces allow, or once when the search comes back to it.  A branch is cut
    when its waste exceeds what a better packing could afford.  Best-fit packings of the
    remaining pieces are the incumbents.  The search ends at the lower bound, when all
    branches are done, or after ``effort`` steps (a few seconds for the default; infinity
    searches to the end) with the best packing found.  Every piece is placed in each case.
    """
    counts = [0] * (capacity + 1)
    for length, n in histogram.items():
        counts[length] = n
    total = sum(length * n for length, n in enumerate(counts))
    bound = -(-total // capacity)
    best = _best_fit(counts, capacity)
    best_size = sum(n for n, _ in best)
    steps = [effort]
    placed: list[tuple[int, Filling]] = []

    def branches(size: int, waste: int, top: int) -> Iterator[tuple[int, int, int]]:
        """Apply each branch in turn; the histogram holds what remains while a branch is open."""
        while top and not counts[top]:
            top -= 1
        if not top:
            return
        counts[top] -= 1
        found = _fillings(counts, capacity - top, (best_size - 1) * capacity - total - waste, steps)
        for filling in found:
            counts[top] += 1
            whole = (top, *filling)
            need = Counter(whole)
            most = min(counts[x] // k for x, k in need.items())
            for times in (most, 1) if most > 1 else (1,):
                spilt = waste + times * (capacity - sum(whole))
                if spilt > (best_size - 1) * capacity - total:
                    continue
                for x, k in need.items():
                    counts[x] -= k * times
                placed.append((times, whole))
                yield size + times, spilt, top
                placed.pop()
                for x, k in need.items():
                    counts[x] += k * times
            counts[top] -= 1
        counts[top] += 1

    open_branches = [branches(0, 0, capacity)]
    descending = True
    while open_branches and best_size > bound:
        node = next(open_branches[-1], None) if steps[0] >= 0 else None
        if node:
            open_branches.append(branches(*node))
            descending = True
            continue
        if descending:  # a leaf, or a branch that can't go on: finish it by best fit
            rest = _best_fit(counts, capacity)
            size = sum(n for n, _ in placed) + sum(n for n, _ in rest)
            if size < best_size:
                best, best_size = [*placed, *rest], size
            descending = False
            steps[0] -= 1000 + 20 * len(rest)
        if steps[0] < 0:
            logger.info("packing search ended after its effort: %d sequences, at least %d needed", best_size, bound)
            break
        open_branches.pop()
    return best


def _slots(packing: list[tuple[int, Filling]]) -> np.ndarray:
    """Rows (length, first rank, pieces per sequence, first sequence, first offset), sorted."""
    rows, used, sequence = [], {}, 0
    for times, filling in packing:
        offset = 0
        for length in sorted(set(filling), reverse=True):
            each, rank = filling.count(length), used.get(length, 0)
            rows.append((length, rank, each, sequence, offset))
            used[length] = rank + each * times
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise and cut; ``nth`` counts the pieces of a length within a task ``part``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in slices(batches, "text", 4_000_000):
            ids, offsets = text_encoder(tokenizer).encode(batch.column("text"), end_id)
            rows = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets.tolist(), offsets[1:].tolist(), strict=False):
                for piece, start in enumerate(range(a, b, capacity)):
                    length = min(b - start, capacity)
                    rows.append((doc, piece, start - a, length, zlib.crc32(ids[start : start + length]), part, seen[length]))
                    seen[length] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part long, nth long"
    )


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document (doc_id, text) in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Each document is its token ids and ``end_id``; only documents longer than ``capacity``
    are cut.  Null and empty texts are one token long; repeated documents are packed as
    often as they occur; an empty table gives no rows.  Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    pieces = write_and_reload(_pieces(documents, tokenizer, capacity, end_id), spark, "pieces")
    by_part = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    histogram = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = _slots(complete_bins(histogram, capacity))
    keys = slots[:, 0] << 44 | slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = slots[np.searchsorted(keys, length << 44 | rank, "right") - 1]
            ahead = rank - at[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(at[:, 3] + ahead // at[:, 2]), pa.array(at[:, 4] + ahead % at[:, 2] * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    ranked = pieces.join(bases, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("nth")).alias("rank")
    )
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
