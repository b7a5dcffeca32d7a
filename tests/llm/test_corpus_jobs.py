"""The text-corpus operators on small rows built here; all texts are made up for the tests."""

import collections
import hashlib
import itertools
import math
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from varda.llm import exact_dedup, licenses, mixing, near_dedup, packing, quality, token_files, topk, toxicity, urls
from varda.llm.tokens import TextEncoder, default_tokenizer
from varda.session import new_output_path

SCHEMA = "doc_id long, text string, source string, score string, leader string"  # the last two clash with inner names


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(300, 1)
    texts = [
        base, base, base.replace(" ", "  \n", 3), base[:-6] + " zz", words(80, 2), None, "", " ", "!!!",
        "hi", "hi", words(9000, 3), "Released under the MIT License.", "CC-BY and Apache License, GNU General Public License", "é ΟΔΟΣ, it's 12 日本",
    ]
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return df.collect()


def token_ids(text, end):
    tokenizer = TextEncoder(default_tokenizer())._tokenizer
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, docs, empty):
    for table in (docs, empty):
        folder = new_output_path(spark, "test-tokens")
        index = token_files.write_token_files(table, folder, default_tokenizer(), 2)
        found = {r.doc_id: r for r in rows(token_files.read_token_files(spark, index, folder))}
        start = 0
        for r in sorted(rows(table), key=lambda r: r.doc_id):
            ids = token_ids(r.text, 2)
            assert found.pop(r.doc_id)[1:] == (start, len(ids), crc(ids))
            start += len(ids)
        assert not found


def fewest(items, capacity):
    best = [len(items)]

    def place(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(items):
            best[0] = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] + items[i] <= capacity:
                place(i + 1, [*bins[:j], bins[j] + items[i], *bins[j + 1 :]])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best[0]


def test_bin_completion_is_optimal_on_small_cases():
    rng = random.Random(0)
    for _ in range(60):
        capacity = rng.choice([10, 20, 50])
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 8))), reverse=True)
        packed = packing.complete_bins(collections.Counter(items), capacity)
        assert sorted((x for n, f in packed for x in f * n), reverse=True) == items
        assert all(sum(f) <= capacity for _, f in packed)
        assert sum(n for n, _ in packed) == fewest(items, capacity)


def test_packing_places_every_token_once(docs, empty):
    assert rows(packing.pack_documents(empty, default_tokenizer())) == []
    placed = rows(packing.pack_documents(docs, default_tokenizer(), capacity=512))
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in placed:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for r in rows(docs):
        ids = token_ids(r.text, 0)
        for piece, p in enumerate(sorted(by_doc[r.doc_id], key=lambda p: p.piece)):
            assert (p.piece, p.start, p.ids_crc32) == (piece, 512 * piece, crc(ids[p.start : p.start + p.length]))
        assert sum(p.length for p in by_doc[r.doc_id]) == len(ids)
    for pieces in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 512


@pytest.mark.parametrize("table_bytes", [64 << 20, 2000])
def test_exact_duplicates_equal_brute_force(docs, empty, table_bytes):
    assert rows(exact_dedup.exact_duplicates(empty)) == []
    groups = collections.defaultdict(list)
    for r in rows(docs):
        groups[re.sub("[\x20\x09-\x0d]+", " ", r.text or "")].append(r.doc_id)
    wanted = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in rows(exact_dedup.exact_duplicates(docs, table_bytes))} == wanted


def test_repeated_rows_keep_one(docs):
    found = rows(exact_dedup.exact_duplicates(docs.unionAll(docs)))
    assert sum(r.kept for r in found) == len({r.text_sha256 for r in found})


def test_signatures_estimate_weighted_jaccard():
    texts = [" ".join(f"w{i}" for i in range(200)), " ".join(f"w{i}" for i in range(170)), "a b c d e " * 200, "a b c d e " * 140]
    text, shingle, count = near_dedup.shingles(pa.array(texts))
    signed = near_dedup.bag_minhash(text, shingle, count, len(texts), 4000)
    bags = [collections.Counter(dict(zip(shingle[text == i].tolist(), count[text == i].tolist(), strict=True))) for i in range(4)]
    for a, b in ((0, 1), (2, 3), (0, 2)):
        true = sum((bags[a] & bags[b]).values()) / sum((bags[a] | bags[b]).values())
        assert abs((signed[a] == signed[b]).mean() - true) < 0.03


def test_signatures_hold_few_shingles_at_a_time(monkeypatch):
    held = []

    def note(texts):
        held.append(sum(map(len, texts.to_pylist())))
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)

    monkeypatch.setattr(near_dedup, "shingles", note)
    texts = ["a b", "word " * 2000] * 1000
    batch = pa.RecordBatch.from_pydict({"doc_id": range(2000), "digest": texts, "words": texts})
    for job in (near_dedup._signatures, near_dedup._bags):
        held.clear()
        assert sum(b.num_rows for b in job([batch])) == 2000
        assert sum(held) == sum(map(len, texts))
        assert max(held) < 4_100_000


def test_few_pairs_at_the_threshold_are_never_compared():
    apart = (1 - near_dedup.SIMILARITY**near_dedup.BAND_ROWS) ** near_dedup.BANDS
    misjudged = math.erfc(near_dedup.PRINT_ERRORS / 2**0.5) / 2
    assert apart + misjudged < 0.0004


def test_near_duplicates(docs, empty):
    assert rows(near_dedup.near_duplicates(empty)) == []
    found = {r.doc_id: r.class_id for r in rows(near_dedup.near_duplicates(docs))}
    assert found == {**{i: i for i in range(15)}, 1: 0, 2: 0, 3: 0, 6: 5, 10: 9}


def test_a_large_group_of_near_copies_equals_brute_force(spark):
    """Copies of one text with 1 to 12 of 150 words replaced: some within 0.8 of each other, some of none."""
    rng, base, texts = random.Random(5), words(150, 50).split(), []
    for i in range(150):
        changed = list(base)
        for place in rng.sample(range(150), 1 + i % 12):
            changed[place] = f"new{i}x{place}"
        texts.append(" ".join(changed))
    bags = [collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    parent = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
            low, high = sorted((parent[a], parent[b]))
            parent = [low if x == high else x for x in parent]
    found = rows(near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert 1 < len(set(parent)) < len(texts)
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(parent))


def test_apportionment_gives_the_highest_quotients():
    rng = np.random.default_rng(0)
    for _ in range(100):
        n, seats = rng.integers(1, 8), rng.integers(0, 40)
        weights, limits, one_by_one = rng.integers(0, 20, n).astype(float), rng.integers(0, 9, n), np.zeros(n, int)
        for _ in range(seats):
            quotients = np.where((one_by_one < limits) & (weights > 0), weights / (2 * one_by_one + 1), 0)
            one_by_one[quotients.argmax()] += quotients.max() > 0
        quotas = mixing.sainte_lague(weights, seats, limits)
        assert quotas.sum() == one_by_one.sum() and np.allclose(sorted(weights / (2 * quotas + 1)), sorted(weights / (2 * one_by_one + 1)))


def test_mix_meets_targets(docs, empty):
    assert rows(mixing.mix_sources(empty)) == []
    mixed = mixing.mix_sources(docs)
    found = rows(mixed)
    assert sorted(found) == sorted(rows(mixing.mix_sources(docs)))
    assert all(r.taken <= 3 * r.size for r in found)
    sources = {r.doc_id: r.source for r in rows(docs)}
    for source in set(sources.values()):
        own = [r for r in found if sources[r.doc_id] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.05 * own[0].target + 2


def test_licences(docs, empty):
    assert rows(licenses.scan_licences(empty)) == []
    found = {r.doc_id: r for r in rows(licenses.scan_licences(docs))}
    assert found[12][1:7] == (5, 1, 3, 3, "mit", "mit")
    assert found[13][1:6] == (9, 3, 0, 5, "apache,cc-by,gpl")
    assert found[5][1:7] == (0, 0, None, None, "", "")


def test_url_verdicts(spark):
    some = [f"https://www.site{i}.example.{t}/{lang}/{i}?a={i}" for i in range(12) for t in ("net", "org", "com") for lang in ("en", "fr", "de")]
    table = spark.createDataFrame([*enumerate(["HTTP://A.NET/x#f", "http://example.net/en/1", "no address", None, *some])], "page_id long, url string")
    found = {r.page_id: r for r in rows(urls.judge_urls(table))}
    assert found[0][1:5] == ("a.net", "/x", "net/", "block")
    assert found[1][1:5] == ("example.net", "/en/1", "example.net/en/", "allow")
    assert found[2][1:4] == found[3][1:4] == ("", "", None)
    assert len(found) == len(some) + 4 and {r.verdict for r in found.values()} == {"allow", "block"}
    assert rows(urls.judge_urls(table.where("false"))) == []


def test_top_inner_products(spark):
    rng = np.random.default_rng(0)
    vectors = [*np.round(rng.normal(size=(60, 4)), 1).tolist(), None, [1.0, None, 0.0, 0.0], [float("nan")] * 4]
    table = spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<double>")
    found = [tuple(r) for r in rows(topk.top_inner_products(table, F.col("vec_id") % 20 == 0, k=5, block_rows=16, query_rows=2))]
    whole = np.floor(1024 * np.array(vectors[:60])).astype(int)
    wanted = []
    for q in (0, 20, 40):
        order = sorted((-(whole[q] @ whole[i]), i) for i in range(60) if i != q)[:5]
        wanted += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(order)]
    assert sorted(found) == wanted


def test_classifiers_learn_from_labels(spark):
    rng = random.Random(0)
    table, labels = [], []
    for i in range(1500):
        bad, rude = rng.random() < 0.3, rng.random() < 0.3
        text = "SPAM!! " * 40 if bad else words(60, i)
        table.append((i, text + (" you idiot trash" if rude else "")))
        labels.append((i, int(not bad), int(rude)))
    docs = spark.createDataFrame([*table, (9999, None)], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    truth = {i: (q, t) for i, q, t in labels if zlib.crc32(str(i).encode()) % 5 == 0}
    good = quality.score_quality(docs, quality.train_quality_model(docs, known))
    toxic = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, known))
    for column, scored in enumerate((good, toxic)):
        found = {r.doc_id: r.score for r in rows(scored)}
        assert len(found) == 1501 and all(0 <= s <= 1 for s in found.values())
        assert np.mean([(found[i] >= 0.5) == t[column] for i, t in truth.items()]) > 0.95


def test_classifiers_without_labels(spark, empty, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in rows(quality.score_quality(docs.limit(2), quality.train_quality_model(docs, none)))}
    assert rows(toxicity.score_toxicity(empty, toxicity.train_toxicity_model(docs, none))) == []


def test_signing_many_short_texts_takes_little_memory():
    texts = pa.array([f"made up text {i} for this test" for i in range(10_000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(10_000)), texts, texts], names=["doc_id", "digest", "words"])
    tracemalloc.start()
    try:
        assert sum(signed.num_rows for signed in near_dedup._signatures(iter([batch]))) == 10_000
        assert tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()


def test_counting_shared_shingles_takes_little_memory():
    rng = np.random.default_rng(0)
    bags = [np.sort(rng.integers(-(2**31), 2**31, 500, np.int32)).tobytes() for _ in range(5_000)]
    bags += bags[:1]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5_001)), pa.array(bags, pa.binary())], names=["id", "bag"])
    tracemalloc.start()
    try:
        assert sum(sum(b.column("texts").to_pylist()) for b in near_dedup._tally(iter([batch]))) == 5_001 * 500
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()
