import itertools
import random
import time
from collections import Counter

import pytest

from varda.llm.packing import _fillings, complete_bins


def check(histogram, capacity, packing):
    placed = Counter()
    for times, filling in packing:
        assert sum(filling) <= capacity
        placed.update({x: n * times for x, n in Counter(filling).items()})
    assert placed == {x: n for x, n in histogram.items() if n}
    return sum(n for n, _ in packing)


@pytest.mark.parametrize("histogram", [{1025: 10, 1: 1500}, {1100: 500, 1: 3000}, {2048: 3, 1: 100_000}, {700: 40_000, 690: 9, 3: 77_777, 1: 5000}])
def test_many_equal_pieces_end_in_seconds(histogram):
    """Such as the single tokens that thousands of empty texts leave."""
    start = time.monotonic()
    size = check(histogram, 2048, complete_bins(histogram, 2048))
    assert time.monotonic() - start < 10
    assert size >= -(-sum(x * n for x, n in histogram.items()) // 2048)


def optimum(pieces, capacity):
    """The fewest sequences, by trying every assignment."""
    best = len(pieces)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for room in sorted(set(rooms)):
            if room >= pieces[i]:
                others = list(rooms)
                others.remove(room)
                place(i + 1, [*others, room - pieces[i]])
        place(i + 1, [*rooms, capacity - pieces[i]])

    place(0, [])
    return best


def test_search_without_a_limit_finds_the_optimum():
    rng = random.Random(8)
    for _ in range(60):
        pieces = sorted((rng.randint(4, 20) for _ in range(10)), reverse=True)
        histogram = dict(Counter(pieces))
        assert check(histogram, 30, complete_bins(histogram, 30, effort=float("inf"))) == optimum(pieces, 30)


def test_only_undominated_fillings_are_tried():
    def counts(*pieces):
        return [pieces.count(x) for x in range(21)]

    assert list(_fillings(counts(5, 4, 3, 2), 9, 0, [1e6])) == [(5, 4)]
    rng = random.Random(3)
    for _ in range(40):
        pieces = [rng.randint(1, 9) for _ in range(6)]
        found = set(_fillings(counts(*pieces), 12, 12, [1e6]))
        ways = {tuple(sorted(c, reverse=True)) for n in range(7) for c in itertools.combinations(pieces, n) if sum(c) <= 12}
        assert found <= ways
        for way in ways - found:  # some kept filling can hold its pieces, group by group
            assert any(holds(kept, way) for kept in found), (pieces, way, found)


def holds(rooms, pieces):
    if not pieces:
        return True
    return any(r >= pieces[0] and holds([*rooms[:i], r - pieces[0], *rooms[i + 1 :]], pieces[1:]) for i, r in enumerate(rooms))
