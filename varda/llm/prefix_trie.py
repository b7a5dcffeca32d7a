"""The trie of conversation prefixes: which openings conversations share, and what sharing saves.

A node is a sequence of turns that some conversation begins with.  Every turn is reduced to
a 128-bit digest, so a conversation travels as a short path.  Paths are sorted and dealt
in ranges, which makes each block of them a connected stretch of the trie, however many
conversations share an opening.  In a block, a minimal perfect hash gives each distinct
prefix digest a slot in flat arrays; counts are scattered into the slots and added up
through the parents' slots, deepest nodes first.  Only prefixes of a block's first and last
path can occur in other blocks.  These few are merged and added up in the same way at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varda.session import ship_package, write_and_reload

BLOCK_TURNS = 1_000_000
_CHUNK = 50_000  # ids joined into one text, so that no row grows with a node's members
_WORD = r"[^\x20\x09-\x0D]+"

_COUNTS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_DIGEST, _PARENT = ["a", "b"], ["parent_a", "parent_b"]
_NODES = pa.schema(
    [(c, pa.int64()) for c in ("depth", "words", "parent_conv_id", *_COUNTS, *_DIGEST, *_PARENT, "last_id")]
    + [("ends_sha256", pa.string()), ("ids", pa.string())]
)
_NODES_DDL = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in _NODES)
_NO_IDS = hashlib.sha256(b"").hexdigest()

Columns = dict[str, np.ndarray]


def gather_turns(rows: DataFrame, keys: Sequence[str] = ("conv_id",)) -> DataFrame:
    """Conversations (``keys``, turns) from their ``rows`` (conv_id, turn, role, text).

    Turns follow their number, null first, equal numbers by role and text; a null role or
    text becomes empty.  Rows without a conv_id belong to no conversation.
    """
    turn = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    return rows.where("conv_id is not null").groupBy(*keys).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def assign_slots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot from 0 for each distinct digest (a, b), without gaps, and the number of slots.

    Digests claim places in a table a little larger than their number.  Whoever finds its
    own digest in its place, compared in full, keeps it; the others try the next table.
    """
    slot, taken, rest, turn = np.zeros(len(a), np.int64), 0, np.arange(len(a)), 1
    while len(rest):
        bits = len(rest).bit_length()
        place = ((a[rest] * np.uint64(turn) + b[rest]) >> np.uint64(64 - bits)).astype(np.int64)
        owner = np.full(1 << bits, -1)
        owner[place] = rest
        found = owner[place]
        own = (a[found] == a[rest]) & (b[found] == b[rest])
        used = np.cumsum(owner >= 0)
        slot[rest[own]] = taken + used[place[own]] - 1
        taken += int(used[-1])
        rest, turn = rest[~own], turn + 2
    return slot, taken


def _add_up(nodes: Columns, parent: np.ndarray, complete: np.ndarray) -> None:
    """Add ``complete`` nodes to their parents' slots, deepest first; the others only receive."""
    order = np.argsort(-nodes["depth"], kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(nodes["depth"][order])) + 1):
        done = level[complete[level]]
        nodes["n_leaves"][done] += nodes["n_children"][done] == 0
        nodes["saved_tokens"][done] += (nodes["n_convs"][done] - 1) * nodes["words"][done]
        done = done[parent[done] >= 0]
        above = parent[done]
        np.add.at(nodes["n_children"], above, 1)
        np.minimum.at(nodes["conv_id"], above, nodes["conv_id"][done])
        for c in ("n_convs", "n_leaves", "saved_tokens"):
            np.add.at(nodes[c], above, nodes[c][done])


def _batch(columns: dict[str, object], rows: int) -> pa.RecordBatch:
    """The given columns, arrays or lists, and nulls for all others."""
    return pa.RecordBatch.from_arrays(
        [pa.nulls(rows, f.type) if columns.get(f.name) is None else pa.array(columns[f.name], f.type, from_pandas=True) for f in _NODES], schema=_NODES
    )


def _signed(digest: np.ndarray, known: np.ndarray) -> pa.Array:
    return pa.array(digest.view(np.int64), mask=~known)


def _block(paths: pa.Table) -> Iterator[pa.RecordBatch]:
    """The nodes of consecutive sorted paths, and the ids that end at nodes shared with other blocks."""
    ids = paths.column("conv_id").to_numpy()
    digests = paths.column("path").to_pylist()
    size = np.fromiter(map(len, digests), np.int64, len(digests)) // 16 + 1  # the root comes first
    start = np.cumsum(size) - size
    depth = np.arange(size.sum()) - np.repeat(start, size)
    turn = depth > 0
    words = np.zeros(len(depth), np.int64)
    words[turn] = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in paths.column("words").chunks])
    lanes = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    prefix = []
    for lane in lanes.T:  # the sum of a path's digests, each weighted by its place
        value = np.zeros(len(depth), np.uint64)
        value[turn] = lane * (2 * depth[turn] + 1).astype(np.uint64)
        total = np.cumsum(value)
        prefix.append(total - np.repeat(total[start], size))
    slot, n = assign_slots(*prefix)
    parent = np.full(n, -1)
    parent[slot[turn]] = slot[np.flatnonzero(turn) - 1]
    nodes: Columns = {c: np.zeros(n, np.int64) for c in ("depth", "words", *_COUNTS)}
    nodes["depth"][slot], nodes["words"][slot] = depth, words
    end = slot[start + size - 1]
    nodes["n_convs"] = np.bincount(end, minlength=n)
    nodes["conv_id"][:] = np.iinfo(np.int64).max
    np.minimum.at(nodes["conv_id"], end, ids)
    shared = np.zeros(n, bool)
    shared[slot[: size[0]]] = shared[slot[start[-1] :]] = True
    _add_up(nodes, parent, ~shared)

    ends = np.full(n, _NO_IDS, object)
    runs = np.append(np.flatnonzero(np.diff(end, prepend=-1)), len(end))
    pieces = []
    for x, y in zip(runs, runs[1:], strict=False):
        if shared[end[x]]:
            pieces += [(end[x], ids[i], ids[min(i + _CHUNK, y) - 1], ",".join(map(str, ids[i : min(i + _CHUNK, y)].tolist()))) for i in range(x, y, _CHUNK)]
        else:
            ends[end[x]] = hashlib.sha256(",".join(map(str, ids[x:y].tolist())).encode()).hexdigest()
    own = [np.zeros(n, np.uint64) for _ in prefix]
    for digest, values in zip(own, prefix, strict=True):
        digest[slot] = values
    below = (parent >= 0) & shared[parent]
    yield _batch(
        nodes
        | {"parent_conv_id": pa.array(nodes["conv_id"][parent], mask=shared | below), "ends_sha256": ends}
        | {c: _signed(d, shared) for c, d in zip(_DIGEST, own, strict=True)}
        | {c: _signed(d[parent], below) for c, d in zip(_PARENT, own, strict=True)},
        n,
    )
    if pieces:
        at, first, last, joined = zip(*pieces, strict=True)
        digest = {c: d[list(at)].view(np.int64) for c, d in zip(_DIGEST, own, strict=True)}
        yield _batch({"conv_id": first, "last_id": last, "ids": joined} | digest, len(pieces))


def _blocks(batches: Iterator[pa.RecordBatch], turns: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows + len(batch.column("words").flatten())
        if size >= turns:
            yield from _block(pa.Table.from_batches(held))
            held, size = [], 0
    if held:
        yield from _block(pa.Table.from_batches(held))


def _top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the nodes that blocks share, once each block's part of them is merged."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    nodes = {c: table.column(c).to_numpy().copy() for c in ("depth", "words", *_COUNTS, *_DIGEST)}
    n = table.num_rows
    above = [table.column(c).combine_chunks().fill_null(0).to_numpy() for c in _PARENT]  # 0, 0 is the root
    slot, _ = assign_slots(*(np.concatenate([nodes[c], up]).view(np.uint64) for c, up in zip(_DIGEST, above, strict=True)))
    row = np.zeros(n, np.int64)
    row[slot[:n]] = np.arange(n)
    parent = np.where(nodes["depth"] > 0, row[slot[n:]], -1)
    _add_up(nodes, parent, np.ones(n, bool))
    yield _batch(nodes | {"parent_conv_id": pa.array(nodes["conv_id"][parent], mask=parent < 0)}, n)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each node from its sorted pieces, read as a stream."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*_DIGEST, "ids")), strict=True):
            if node == (a, b):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=[*_DIGEST, "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], names=[*_DIGEST, "ends_sha256"])


def prefix_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The nodes of the trie of ``conversations`` (conv_id, turns: array of structs with role and text).

    One row per distinct sequence of first turns, the empty one (depth 0) included:
    conv_id (the smallest of the conversations that begin so, which are its members), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless nodes at
    or below it), saved_tokens (words of last turns that need no second computation, summed over
    the nodes at or below it) and ends_sha256 (of the ids of the members that end here).

    Null turns, roles and texts are empty ones; a conversation with null or no turns is a
    member of the root alone.  Rows without a conv_id are left out, rows that repeat one are
    conversations of their own.  An empty table gives no rows.  Other columns are ignored.
    A task holds ``block_turns`` turns at a time, and a conversation's digests at least.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    role, text = (lambda t, c=c: F.coalesce(t[c].cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.transform(turns, lambda t: F.md5(F.concat_ws(":", F.length(role(t)).cast("string"), role(t), text(t))))
    paths = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.unhex(F.array_join(digest, "")).alias("path"),
        F.transform(turns, lambda t: F.regexp_count(text(t), F.lit(_WORD))).alias("words"),
    )
    ordered = write_and_reload(paths, spark, "paths").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = write_and_reload(ordered.mapInArrow(lambda b: _blocks(b, block_turns), _NODES_DDL), spark, "trie")

    whole = nodes.where("ids is null")
    split = whole.where("a is not null").groupBy(_DIGEST).agg(
        *(F.first(c).alias(c) for c in ("depth", "words", *_PARENT)),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in _COUNTS[1:]),
    )
    top = write_and_reload(split.repartition(1).mapInArrow(_top, _NODES_DDL), spark, "trie-top").drop("ends_sha256")
    pieces = nodes.where("ids is not null").select(*_DIGEST, "conv_id", "last_id", "ids").repartition(*_DIGEST)
    ends = pieces.sortWithinPartitions(*_DIGEST, "conv_id", "last_id").mapInArrow(_hash_ids, "a long, b long, ends_sha256 string")
    shared = top.join(ends, _DIGEST, "left").fillna(_NO_IDS, "ends_sha256")

    inner = whole.where("a is null")
    parents = top.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("above"))
    hanging = inner.where("parent_a is not null").join(parents, _PARENT).withColumn("parent_conv_id", F.col("above"))
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS[1:], "ends_sha256"]
    return inner.where("parent_a is null").select(columns).unionByName(hanging.select(columns)).unionByName(shared.select(columns))
