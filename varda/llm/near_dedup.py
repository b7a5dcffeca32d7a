"""Near-duplicate texts by weighted MinHash (BagMinHash) over five-word shingles.

A text is the multiset of its shingles, and two texts are linked when their weighted
Jaccard similarity is at least 0.8.  Signatures come from Poisson processes: a shingle that
occurs n times owns the points of its process below level n, so the earliest point of each
signature component agrees between two texts with a probability equal to their similarity.
Bands of components give candidates, and the shingles themselves decide.

Buckets may hold a large part of the corpus.  So every member is first compared with one
pivot of its bucket: the text that shares most buckets with others, near the middle of its
group.  That joins most of a large group.  Then only members that are still in different
classes are compared with each other, and of these only the ones that can be alike, since a
shingle that no other text has is in no overlap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.llm.tokens import slices
from varda.operators.clustering import connected_components
from varda.session import checkpointed, ship_package, write_and_reload
from varda.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 32, 6
COMPONENTS = BANDS * BAND_ROWS
_BITS = 44  # of a shingle's hash; the rest of a 64-bit key tells the document or the copy
_PRINT_BITS = 8  # of each component, one byte, to estimate similarity with
PRINT_ERRORS = 3.5  # standard errors that an estimate may lie too low
PIECE_BYTES = 2_000_000  # of text or shingles that a task works on at a time
SHORT_BYTES = 300  # texts below this size are signed together


def _mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64: well-spread 64-bit values from any 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash(words: pa.Array) -> np.ndarray:
    """64-bit hashes of words."""
    digests = b"".join(hashlib.blake2b(w, digest_size=8).digest() for w in pc.cast(words, pa.binary()).to_pylist())
    return np.frombuffer(digests, "<u8")


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of the distinct shingles of word sequences, sorted by text.

    Words are separated by spaces.  A text of fewer than five words is one shingle; a text
    without words has none.
    """
    lists = pc.split_pattern(texts, " ")
    bounds = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    named = pc.greater(pc.binary_length(coded.dictionary), 0).to_numpy(zero_copy_only=False)[codes]
    size = np.diff(np.concatenate([[0], np.cumsum(named)])[bounds - bounds[0]])
    total = int(size.sum())
    padded = np.concatenate([_hash(coded.dictionary)[codes[named]], np.zeros(SHINGLE_WORDS, np.uint64)])
    start = np.repeat(np.cumsum(size) - size, size)
    place, length = np.arange(total) - start, np.repeat(size, size)
    value = np.zeros(total, np.uint64)
    for i in range(SHINGLE_WORDS):
        value = _mix(value + np.where(place + i < length, padded[i : i + total], np.uint64(i)))
    whole = (place + SHINGLE_WORDS <= length) | (place == 0)
    owner = np.repeat(np.arange(len(size), dtype=np.uint64), size)
    keys = np.sort(owner[whole] << np.uint64(_BITS) | value[whole] >> np.uint64(64 - _BITS))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(_BITS)).astype(np.int64), keys & np.uint64((1 << _BITS) - 1), count


def _earliest_points(
    text: np.ndarray, shingle: np.ndarray, count: np.ndarray, horizon: np.ndarray, components: int, out: np.ndarray
) -> None:
    """Lower ``out`` (texts x components, flat) to the points before each text's ``horizon``.

    Levels 1, 2, 3-4, 5-8, ... have a process each; of the interval that holds a shingle's
    count, only the points at levels up to the count are its own.
    """
    below, width = 0, 1
    while len(text):
        state = _mix(shingle * np.uint64(2 * below + 1) + np.uint64(width))
        who, most, time = text, count - below, np.zeros(len(text))
        while len(who):
            state = _mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((state >> np.uint64(11)) + 0.5) * 2.0**-53) / (width * components)
            on = time <= horizon[who]
            state, who, most, time = state[on], who[on], most[on], time[on]
            drawn = _mix(~state)
            component = ((drawn >> np.uint64(32)) * np.uint64(components) >> np.uint64(32)).astype(np.int64)
            own = (drawn & np.uint64(0xFFFFFFFF)) * np.uint64(width) >> np.uint64(32) < most
            np.minimum.at(out, (who * components + component)[own], time[own])
        below, width = below + width, max(1, below + width)
        more = count > below
        text, shingle, count = text[more], shingle[more], count[more]


def bag_minhash(
    text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, components: int = COMPONENTS
) -> np.ndarray:
    """Signatures (texts x components); a text without shingles has infinite components."""
    weight = np.bincount(text, count, texts)
    horizon = (np.log(components) + 3) / np.maximum(weight, 1)
    out = np.full(texts * components, np.inf)
    open_ = weight > 0
    while open_.any():
        some = open_[text]
        _earliest_points(text[some], shingle[some], count[some], horizon, components, out)
        open_ &= np.isinf(out.reshape(texts, components)).any(axis=1)
        horizon[open_] *= 2
    return out.reshape(texts, components)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, short texts together, long ones in small pieces.

    The fewer shingles a text has, the more points each of them needs, one after the other.
    So short texts share that work, and long ones, which take the memory, don't repeat it.
    """
    for batch in batches:
        short = pc.less(pc.binary_length(batch.column("words")), SHORT_BYTES)
        yield from slices([batch.filter(short)], "words", SHORT_BYTES * 10_000)
        for piece in slices([batch], "words", PIECE_BYTES):  # filtered one by one, as a batch may be large
            long = piece.filter(pc.greater_equal(pc.binary_length(piece.column("words")), SHORT_BYTES))
            if long.num_rows:
                yield long


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys and prints: a few bits of every component."""
    for batch in _by_length(batches):
        words = batch.column("words")
        text, shingle, count = shingles(words)
        values = bag_minhash(text, shingle, count, len(words)).view(np.uint64)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(words), BANDS))
        for i in range(BAND_ROWS):
            keys = _mix(keys + values[:, i::BAND_ROWS])
        prints = (_mix(values) >> np.uint64(64 - _PRINT_BITS)).astype(np.uint8).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), batch.column("digest"), pa.array(np.bincount(text, count, len(words)).astype(np.int64)),
                *(pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64())) for x in (np.ascontiguousarray(keys), prints)),
            ],
            names=["doc_id", "digest", "size", "bands", "prints"],
        )


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as sorted 32-bit hashes, the copies of a shingle told apart."""
    for batch in slices(batches, "words", PIECE_BYTES):
        text, shingle, count = shingles(batch.column("words"))
        copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        values = (_mix(np.repeat(shingle, count) | copy.astype(np.uint64) << np.uint64(_BITS)) >> np.uint64(32)).astype(np.uint32)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(text, count, batch.num_rows).astype(np.int64))])
        bags = [np.sort(values[a:b]).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bags, pa.binary())], names=["id", "bag"])


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a piece have each shingle, and one of them."""
    for batch in slices(batches, "bag", PIECE_BYTES):
        bags = [np.frombuffer(bag.as_buffer(), np.int32) for bag in batch.column("bag")]
        owner = np.repeat(batch.column("id").to_numpy(), [len(bag) for bag in bags])
        shingle, first, texts = np.unique(np.concatenate([np.zeros(0, np.int32), *bags]), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(shingle), pa.array(texts), pa.array(owner[first])], names=["shingle", "texts", "id"])


def _linked(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The pairs whose multisets overlap enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("bag_u"), batch.column("bag_v"), strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (a, b))
            merged = np.sort(np.concatenate([x, y]), kind="stable")
            common = int((merged[1:] == merged[:-1]).sum())
            keep.append(common >= similarity * (len(merged) - common) - 1e-9)
        yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))


def word_sequence(text: Column) -> Column:
    """The lower-case words of a text, separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))


def _alike(a: str, b: str, similarity: float) -> Column:
    """Whether shingles and prints allow ``similarity``, the prints with ``PRINT_ERRORS`` to spare.

    Two texts have at most ``common`` shingles in common, the smaller count of those that others have too.
    """
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    common = F.least(f"{a}.common", f"{b}.common")
    differing = sum(
        (F.bit_count(F.col(f"{a}.prints")[i].bitwiseXOR(F.col(f"{b}.prints")[i])) for i in range(COMPONENTS * _PRINT_BITS // 64)),
        F.lit(0),
    )
    apart = 1 - similarity
    error = (((1 + 1 / _PRINT_BITS) * apart - apart**2) / COMPONENTS) ** 0.5
    near = differing <= COMPONENTS * _PRINT_BITS / 2 * (apart + PRINT_ERRORS * error)
    return (common >= similarity / (1 + similarity) * sizes - 1e-6) & near


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicate texts in ``documents`` (doc_id, text): one row per document.

    Returns doc_id, class_id (the smallest doc_id of the class) and kept (whether they are
    equal).  A class is a connected component of links, so its far ends may be less alike.
    Words are compared without case and punctuation.  Texts without words, null included,
    are alike if they are equal; rows without a doc_id stay alone, with a null class; rows
    that repeat a doc_id share its class.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), word_sequence(F.col("text")).alias("words"), F.coalesce("text", F.lit("")).alias("text")
    )
    told = F.sha2(F.when(F.col("words") == "", F.concat(F.lit(" "), "text")).otherwise(F.col("words")), 256)
    signed = write_and_reload(
        texts.where("doc_id is not null").select("doc_id", told.alias("digest"), "words")
        .mapInArrow(_signatures, "doc_id long, digest string, size long, bands array<long>, prints array<long>"),
        spark, "signatures",
    )
    # Texts with the same words are one node, named by its smallest doc_id.
    nodes = signed.groupBy("digest").agg(F.min("doc_id").alias("id"))
    distinct = signed.join(nodes, [signed["digest"] == nodes["digest"], signed["doc_id"] == nodes["id"]]).select("id", "bands", "prints", "size").dropDuplicates(["id"])
    rows = distinct.where("size > 0").select("id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("id").alias("members")).where("members > 1")
    met = rows.join(shared, "bucket").groupBy("id").agg(F.collect_list("bucket").alias("buckets"), F.sum("members").alias("met"))
    crowded = write_and_reload(
        met.join(distinct.select("id", "prints", "size"), "id").select("id", "prints", "size", "met", F.explode("buckets").alias("bucket")), spark, "buckets"
    )
    candidates = crowded.select(F.col("id").alias("doc_id")).distinct()
    bags = write_and_reload(
        texts.select("doc_id", "words").join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_bags, "id long, bag binary"), spark, "bags"
    )

    def linked(pairs: DataFrame) -> DataFrame:
        ends = [F.least("a.id", "b.id").alias("u"), F.greatest("a.id", "b.id").alias("v")]
        sides = [bags.select(F.col("id").alias(c), F.col("bag").alias(f"bag_{c}")) for c in "uv"]
        both = pairs.select(ends).distinct().join(sides[0], "u").join(sides[1], "v").select("u", "v", "bag_u", "bag_v")
        return checkpointed(both.mapInArrow(lambda b: _linked(b, similarity), "u long, v long"))

    def apart(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The members of buckets that hold several classes, and these buckets' pivots."""
        placed = crowded.join(classes, crowded["id"] == classes["node"]).select("bucket", "id", "prints", "size", F.col("size").alias("common"), "met", "component")
        split = placed.groupBy("bucket").agg(
            F.min("component").alias("least"), F.max("component").alias("most"), F.max_by("id", F.struct("met", "id")).alias("pivot")
        ).where("least < most").select("bucket", "pivot")
        several = checkpointed(placed.join(split, "bucket"))
        return several, several.where("id = pivot")

    same_bucket = F.col("a.bucket") == F.col("b.bucket")
    members = candidates.select(F.col("doc_id").alias("node"))
    every, pivots = apart(members.withColumn("component", F.col("node")))
    links = linked(every.alias("a").join(pivots.alias("b"), same_bucket & (F.col("a.id") != F.col("b.id")) & _alike("a", "b", similarity)))
    rest, _ = apart(checkpointed(connected_components(members, links)))

    ids = rest.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
    tallies = bags.join(ids, "id", "left_semi").select("id", "bag").mapInArrow(_tally, "shingle int, texts long, id long")
    lone = tallies.groupBy("shingle").agg(F.sum("texts").alias("texts"), F.min("id").alias("id")).where("texts = 1").groupBy("id").agg(F.count("id").alias("lone"))
    common = F.col("size") - F.coalesce("lone", F.lit(0))
    rest = checkpointed(rest.join(ids.join(lone, "id", "left"), "id").withColumn("common", common).where(common >= similarity * F.col("size") - 1e-6))
    once = F.col("a.bucket") == F.array_min(F.array_intersect("a.buckets", "b.buckets"))  # a pair may share several
    across = same_bucket & (F.col("a.component") < F.col("b.component")) & _alike("a", "b", similarity) & once
    classes = checkpointed(connected_components(members, links.unionByName(linked(rest.alias("a").join(rest.alias("b"), across)))))
    named = nodes.join(classes, nodes["id"] == classes["node"], "left").select("digest", F.coalesce("component", "id").alias("class_id"))
    placed = signed.select("doc_id", "digest").join(named, "digest").select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
    alone = documents.where("doc_id is null").select(*(F.lit(None).cast("bigint").alias(c) for c in ("doc_id", "class_id")), F.lit(True).alias("kept"))
    return placed.unionByName(alone)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of its near duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
