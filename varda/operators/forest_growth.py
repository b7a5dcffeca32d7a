"""Growing and reading one decision tree over rows that fit in a task.

Trees are grown level by level, all nodes of a level at once, until nodes are pure: no
depth limit.  Targets are a matrix (class indicators, or one column for regression), for
which the fall in Gini impurity and in variance is the same formula.  A numeric split
lies between two values; a categorical one orders the categories of its node by their
mean target and cuts that order, which finds the best of all two-way groupings.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, fields

import numpy as np


@dataclass
class Tree:
    """Arrays over nodes; ``feature`` is -1 at leaves.

    A row goes left when its value is at most ``threshold``.  At a categorical split, the side
    of a category that occurred there is found by ``key`` (node * codes + category).  A row of
    another category goes both ways, in shares as the training rows had them.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray  # the right child follows
    value: np.ndarray  # nodes x targets: weighted means
    weight: np.ndarray
    key: np.ndarray
    key_left: np.ndarray

    def spread(self, x: np.ndarray, categories: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, leaf, share): where every row of ``x`` ends up; its shares add up to 1."""
        codes = _codes(categories)
        row, node, share = np.arange(len(x)), np.zeros(len(x), np.int64), np.ones(len(x))
        done = []
        while len(row):
            leaf = self.feature[node] < 0
            done.append((row[leaf], node[leaf], share[leaf]))
            row, node, share = row[~leaf], node[~leaf], share[~leaf]
            f, child = self.feature[node], self.left[node]
            v = x[row, f]
            to_left = (v <= self.threshold[node]).astype(float)
            named = np.flatnonzero(categories[f] > 0)
            if len(named):
                wanted = node[named] * codes + v[named].astype(np.int64)
                found = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
                usual = self.weight[child[named]] / self.weight[node[named]]
                to_left[named] = np.where(self.key[found] == wanted, self.key_left[found], usual)
            some, others = to_left > 0, to_left < 1
            row = np.concatenate([row[some], row[others]])
            node = np.concatenate([child[some], child[others] + 1])
            share = np.concatenate([(share * to_left)[some], (share * (1 - to_left))[others]])
        return tuple(np.concatenate(c) for c in zip(*done, strict=True)) if done else (row, node, share)

    def predict(self, x: np.ndarray, categories: np.ndarray) -> np.ndarray:
        """Mean targets of every row."""
        row, leaf, share = self.spread(x, categories)
        return np.column_stack([np.bincount(row, share * v[leaf], len(x)) for v in self.value.T])

    def depth(self) -> int:
        depth = np.zeros(len(self.feature), np.int64)
        for node in np.flatnonzero(self.feature >= 0):
            depth[self.left[node] : self.left[node] + 2] = depth[node] + 1
        return int(depth.max())

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{f.name: getattr(self, f.name) for f in fields(self)})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Tree:
        return cls(**np.load(io.BytesIO(data)))


def _codes(categories: np.ndarray) -> int:
    return int(categories.max(initial=0)) + 2


def _gains(order: np.ndarray, node: np.ndarray, v: np.ndarray, w: np.ndarray, wt: np.ndarray, total: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best cut of each node along ``order``: its gain and the place of the last row on the left."""
    at, value = node[order], v[order]
    out, place = np.full(len(weight), -np.inf), np.zeros(len(weight), np.int64)
    cuts = np.flatnonzero((at[1:] == at[:-1]) & (value[1:] > value[:-1]))
    if len(cuts):
        first = np.flatnonzero(np.diff(at, prepend=-1))
        begin = np.zeros(len(weight), np.int64)
        begin[at[first]] = first
        w, wt = w[order], wt[order]
        seen, sums = np.cumsum(w), np.cumsum(wt, axis=0)
        at = at[cuts]
        begin = begin[at]
        seen_left = seen[cuts] - seen[begin] + w[begin]
        sums_left = sums[cuts] - sums[begin] + wt[begin]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (sums_left**2).sum(axis=1) / seen_left + ((total[at] - sums_left) ** 2).sum(axis=1) / (weight[at] - seen_left)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        best = np.maximum.reduceat(gain, first)
        hit = np.flatnonzero(gain == np.repeat(best, np.diff(np.append(first, len(at)))))
        place[at[hit[::-1]]] = cuts[hit[::-1]]  # the first of equal cuts
        out[at[first]] = best
    return out - (total**2).sum(axis=1) / weight, place


def grow(x: np.ndarray, categories: np.ndarray, targets: np.ndarray, weights: np.ndarray, tried: int, rng: np.random.Generator) -> Tree:
    """A full tree.  ``categories`` gives the number of categories of each column of ``x``, 0 for numbers.

    Only rows of positive weight count.  ``tried`` columns, drawn anew for each node, may split
    it, and the others only where none of these can.
    """
    rows = np.flatnonzero(weights > 0)
    x, targets, w = np.asfortranarray(x[rows]), targets[rows], weights[rows].astype(float)
    width, codes = x.shape[1], _codes(categories)
    presorted = [np.argsort(x[:, f], kind="stable") for f in range(width)]
    feature, threshold, left, values, sizes, keys, sides = [], [], [], [], [], [], []
    node = np.zeros(len(x), np.int64)  # within the level; -1 once in a leaf
    made, count = 0, 1
    while count:
        live = node >= 0
        if live.mean() < 0.8:  # rows in leaves take no further part
            moved = np.cumsum(live) - 1
            presorted = [moved[order[live[order]]] for order in presorted]
            x, targets, w, node = np.asfortranarray(x[live]), targets[live], w[live], node[live]
            live = live[live]
        wt = w[:, None] * targets
        weight = np.bincount(node[live], w[live], count)
        total = np.column_stack([np.bincount(node[live], wt[live, k], count) for k in range(targets.shape[1])])
        least, most = np.full((2, count, targets.shape[1]), [[[np.inf]], [[-np.inf]]])
        np.minimum.at(least, node[live], targets[live])
        np.maximum.at(most, node[live], targets[live])
        open_nodes = (most > least).any(axis=1)
        split, cut, ranks = np.full(count, -1), np.zeros(count), {}
        allowed = rng.random((count, width)).argsort(axis=1).argsort(axis=1) < tried
        for mask in (allowed & open_nodes[:, None], ~allowed):
            best = np.where(split < 0, -np.inf, np.inf)
            mask = mask & (open_nodes & (split < 0))[:, None]
            for f in np.flatnonzero(mask.any(axis=0)):
                order = presorted[f][live[presorted[f]]]
                order = order[mask[node[order], f]]
                v = x[:, f]
                if categories[f]:
                    group, member = np.unique(node[order] * codes + v[order].astype(np.int64), return_inverse=True)
                    lead = total[group // codes].argmax(axis=1)  # exact for one target and for two classes
                    means = np.bincount(member, wt[order, lead[member]]) / np.bincount(member, w[order])
                    rank = np.empty(len(group))
                    rank[np.lexsort((group, means, group // codes))] = np.arange(len(group))
                    v = np.zeros(len(x))
                    v[order] = rank[member]
                    ranks.setdefault(f, []).append((group, rank))
                    order = order[np.argsort(v[order], kind="stable")]
                order = order[np.argsort(node[order].astype(np.min_scalar_type(count)), kind="stable")]
                gain, place = _gains(order, node, v, w, wt, total, weight)
                better = np.flatnonzero(gain > best + 1e-12 * np.where(np.isfinite(best), np.abs(best), 0.0))
                best[better], split[better] = gain[better], f
                low, high = v[order[place[better]]], v[order[place[better] + 1]]
                middle = (low + high) / 2
                cut[better] = np.where(middle < high, middle, low)

        parts = np.flatnonzero(split >= 0)
        child = np.full(count, -1)
        child[parts] = 2 * np.arange(len(parts))
        goes_left = np.zeros(len(x), bool)
        inside = np.flatnonzero(live)
        inside = inside[split[node[inside]] >= 0]
        goes_left[inside] = x[inside, split[node[inside]]] <= cut[node[inside]]
        for f, (group, rank) in ((f, found) for f, several in ranks.items() for found in several):
            own = split[group // codes] == f
            side = rank[own] <= cut[group[own] // codes]
            keys.append(group[own] + made * codes)
            sides.append(side)
            some = inside[split[node[inside]] == f]
            wanted = node[some] * codes + x[some, f].astype(np.int64)
            here = np.isin(wanted, group[own])
            goes_left[some[here]] = side[np.searchsorted(group[own], wanted[here])]
        feature.append(split)
        threshold.append(cut)
        left.append(np.where(split >= 0, made + count + child, -1))
        values.append(total / weight[:, None])
        sizes.append(weight)
        following = np.full(len(x), -1)
        following[inside] = child[node[inside]] + ~goes_left[inside]
        node, made, count = following, made + count, 2 * len(parts)
    key = np.concatenate([*keys, np.zeros(0, np.int64)])
    order = np.argsort(key)
    side = np.concatenate([*sides, np.zeros(0, bool)])
    return Tree(*(np.concatenate(c) for c in (feature, threshold, left, values, sizes)), key[order], side[order])


def best_cut(total: np.ndarray, offset: np.ndarray, categories: np.ndarray, cuts: list[np.ndarray], tried: np.ndarray) -> dict | None:
    """The best cut of a node from sums over its rows, or None if there is none.

    ``total`` has a row for every value range or category of every column, which begins at
    ``offset``: the weight, then the weighted targets.
    """
    best, gain = None, -np.inf
    if total.shape[1] > 2 and np.count_nonzero(total[:, 1:].any(axis=0)) < 2:
        return None  # one class only
    for f in [*sorted(tried), *sorted(set(range(len(categories))) - set(tried))]:
        if best and f not in tried:
            break
        part = total[offset[f] : offset[f + 1]]
        seen = np.flatnonzero(part[:, 0])
        if len(seen) < 2:
            continue
        if categories[f]:
            lead = 1 + part[:, 1:].sum(axis=0).argmax()
            seen = seen[np.argsort(part[seen, lead] / part[seen, 0], kind="stable")]
        left = np.cumsum(part[seen], axis=0)
        right = left[-1] - left
        own = (left[:-1, 1:] ** 2).sum(axis=1) / left[:-1, 0] + (right[:-1, 1:] ** 2).sum(axis=1) / right[:-1, 0] - (left[-1, 1:] ** 2).sum() / left[-1, 0]
        i = int(np.argmax(own))
        if own[i] > gain:
            gain = own[i]
            named = bool(categories[f])
            best = {
                "feature": int(f),
                "threshold": 0.0 if named else float(cuts[f][seen[i]]),
                "codes": seen.tolist() if named else [],
                "codes_left": (np.arange(len(seen)) <= i).tolist() if named else [],
                "left_weight": left[i, 0],
                "right_weight": right[i, 0],
                "left_value": (left[i, 1:] / left[i, 0]).tolist(),
                "right_value": (right[i, 1:] / right[i, 0]).tolist(),
            }
    return best
