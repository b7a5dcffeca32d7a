"""The trie of conversation prefixes against one built turn by turn; all turns are made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from varda.llm.prefix_trie import assign_slots, gather_turns, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string, a string"  # the last two clash with inner names


def brute(conversations):
    """Every prefix as a key of its own."""
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv, turns in conversations:
        path = tuple((t[0] or "", t[1] or "") if t else ("", "") for t in turns or [])
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
        ends[path].append(conv)
    children = collections.Counter(p[:-1] for p in members if p)
    found = collections.Counter()
    for node, convs in members.items():
        below = [p for p in members if p[: len(node)] == node]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        told = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        found[min(convs), len(node), parent, len(convs), children[node], sum(not children[p] for p in below), saved, told] += 1
    return found


def made_up(seed, n):
    rng = random.Random(seed)
    texts = ["hello there", "", "a b\tc", "x y z", None, "one two three four"]
    rows = [(i, [(rng.choice(["user", "bot", None]), rng.choice(texts)) for _ in range(min(rng.randint(0, 6), rng.randint(0, 6)))]) for i in range(-3, n)]
    rows += [(1000 + i, [("user", "hello there"), ("bot", "x")]) for i in range(n)]  # one conversation many times
    rows += [(5000, [("user", f"turn {i}") for i in range(150)]), (5001, None), (5002, [None, ("user", "")])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_turns", [1, 1_000_000])
def test_trie_equals_brute_force(spark, block_turns):
    """With blocks of one batch, and batches of 7 rows, most nodes lie in several blocks."""
    rows = made_up(block_turns, 60)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7" if block_turns == 1 else "10000")
    try:
        found = prefix_trie(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA), block_turns)
        assert collections.Counter(map(tuple, found.collect())) == brute(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_and_nameless(spark):
    table = spark.createDataFrame([(None, [("user", "hi")], "x", "y")], SCHEMA)
    assert prefix_trie(table).collect() == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (1, 2, "bot", "d"), (None, 0, "user", "x")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, [(t.role, t.text) for t in r.turns]) for r in found] == [(1, [("", "a"), ("user", ""), ("bot", "d"), ("user", "c")])]


def test_slots_are_a_minimal_perfect_hash():
    rng = np.random.default_rng(0)
    a, b = (np.concatenate([x, x[:500]]) for x in rng.integers(0, 2**64, (2, 3000), np.uint64))
    a[:100] = 7  # told apart by their other half only
    a[3000:3100] = 7
    slot, n = assign_slots(a, b)
    assert n == 3000 and sorted(set(slot)) == list(range(3000))
    assert (slot[:500] == slot[3000:]).all()
