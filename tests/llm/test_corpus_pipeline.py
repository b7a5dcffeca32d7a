"""The stages of the corpus pipeline on rows that repeat or have no doc_id; all texts are made up for the tests."""

import collections
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def repeated(spark):
    """Five texts, the last a near copy of the first; rows repeat, share a doc_id or have none."""
    a, b, c, d = (words(200, seed) for seed in range(4))
    rows = [(1, a), (1, a), (1, b), (None, b), (None, c), (None, c), (None, d), (2, d), (None, a[:-5] + "zzzzz")]
    return table(spark, [(i, t, "s") for i, t in rows])


def test_quality_judges_every_row_by_its_own_text(spark, tmp_path):
    good, bad = [words(60, i) for i in range(300)], ["SPAM!! " * (30 + i % 9) for i in range(300)]
    docs = table(spark, [(i, t, "s") for i, t in enumerate(good + bad)])
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    unnamed = table(spark, [(None, good[0], "s"), (None, bad[0], "s"), (7, good[1], "s"), (7, bad[1], "s")])
    kept = corpus_pipeline.drop_low_quality(spark, docs.unionAll(unnamed), str(tmp_path)).collect()
    assert collections.Counter(r.text for r in kept) == collections.Counter([*good, good[0], good[1]])


def test_one_row_of_each_text_stays(spark, repeated):
    kept = corpus_pipeline.drop_exact_copies(spark, repeated, "").collect()
    assert sorted(r.text for r in kept) == sorted({r.text for r in repeated.collect()})
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 1, 2]


def test_one_row_of_each_near_class_stays(spark, repeated):
    kept = corpus_pipeline.drop_near_copies(spark, repeated, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted(zip((1, 1, 0, 2), (words(200, seed) for seed in range(4)), strict=True))


def test_mix_does_not_multiply_rows_that_share_an_id(spark):
    docs = table(spark, [(None if i % 3 else 5, words(50, i), f"s{i % 2}") for i in range(120)])
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    assert abs(sum(len(r.text.split()) for r in mixed) - 120 * 50) <= 0.05 * 120 * 50


def test_mix_passes_on_whole_texts(spark):
    docs = table(spark, [(i, words(40 + i, i).replace(" ", "\n", 3), f"s{i % 3}") for i in range(90)])
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    assert mixed and {tuple(r) for r in mixed} <= {tuple(r) for r in docs.collect()}
