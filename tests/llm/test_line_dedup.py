"""Repeated lines against a dictionary of first holders; all texts are made up for the tests."""

import collections
import random

import pytest

from varda.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, line string, keep string"  # the last two clash with inner names
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def brute(documents):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)

    first = {}
    for doc, text in sorted(documents):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc)
    out = []
    for doc, text in documents:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.mark.parametrize("partitions", ["1", "23"])
def test_lines_equal_brute_force(spark, partitions):
    """One line is in most documents and often repeated, so that it spans several ranges."""
    rng = random.Random(1)
    lines = ["A common line of text", "  a COMMON line of text\t", "short", "", " ÀÉ long enough ÀÉ", " àé long enough àé", *(f"line number {i} of many" for i in range(60))]
    documents = [(i, "\n".join(rng.choices(lines, [40, 40, 5, 5, 3, 3, *[1] * 60], k=rng.randint(1, 12)))) for i in range(-5, 300)]
    documents += [(400, None), (401, ""), (402, "\n\n"), (403, "\n".join(["A common line of text"] * 900)), (404, "word " * 50_000 + "\n" + lines[0])]
    rng.shuffle(documents)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = drop_repeated_lines(spark.createDataFrame([(*d, "x", "y") for d in documents], SCHEMA))
        assert sorted(map(tuple, found.collect())) == brute(documents)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repeated_and_nameless_rows(spark):
    line = "the same long line"
    rows = [(7, line), (7, line), (7, line + "\nmore"), (None, line), (None, line + "\nalso")]
    found = drop_repeated_lines(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)).collect()
    dropped = collections.Counter((r.doc_id, r.n_lines, r.n_dropped) for r in found)
    assert dropped[None, 1, 1] == dropped[None, 2, 1] == 1
    assert sum(r.n_dropped == 0 for r in found) in (1, 2)  # either text of document 7 comes first
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
