"""Huber-loss gradient boosting of shallow regression trees, one model per group.

Spark partitions the groups (one station's series per task; a series is bounded
by its span of years) and this module fits the group's model with NumPy inside
the task.  The method is Friedman's (2001) M-regression boosting:

* start from the median of the target;
* each round, delta is the alpha-quantile of the absolute residuals, the tree is
  fitted (least squares) to the residuals clipped at +-delta on a row subsample,
  trying a random subset of features at every split;
* each leaf's value is the median residual in the leaf plus the mean clipped
  deviation from that median; the model adds ``rate`` times the leaf value;
* a held-out validation part stops the rounds after ``patience`` rounds without
  an improvement of the validation Huber loss larger than ``tol``.

Split candidates are the quantile bin edges of each feature (histogram splits),
which keeps one tree at a few vectorised NumPy calls.  A fitted model is a list
of flat node rows, written and read as an ordinary table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class HuberParams:
    alpha: float = 0.9
    max_trees: int = 1200
    rate: float = 0.035
    depth: int = 3
    subsample: float = 0.85
    max_features: str | int = "sqrt"
    validation: float = 0.1
    patience: int = 20
    tol: float = 1e-4
    bins: int = 64
    seed: int = 42


NODE_COLUMNS = ["tree", "node", "feature", "threshold", "left", "right", "value"]


def _huber_loss(residual: np.ndarray, delta: float) -> float:
    a = np.abs(residual)
    quad = a <= delta
    return float(np.mean(np.where(quad, 0.5 * residual * residual, delta * (a - 0.5 * delta))))


def _bin_edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    edges = []
    qs = np.linspace(0, 1, bins + 1)[1:-1]
    for j in range(x.shape[1]):
        e = np.unique(np.quantile(x[:, j], qs))
        edges.append(e)
    return edges


def _median(x: np.ndarray) -> float:
    half = len(x) // 2
    if len(x) % 2:
        return float(np.partition(x, half)[half])
    low, high = np.partition(x, [half - 1, half])[half - 1 : half + 1]
    return float((low + high) / 2)


def _quantile(x: np.ndarray, share: float) -> float:
    """The value at ``share`` of the sorted ``x``, interpolated."""
    at = share * (len(x) - 1)
    low = int(at)
    a, b = np.partition(x, [low, min(low + 1, len(x) - 1)])[[low, min(low + 1, len(x) - 1)]]
    part = at - low
    return float(a + (b - a) * part if part < 0.5 else b - (b - a) * (1 - part))


def _parted(idx: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``idx`` where ``right`` is false and where it is true, each in the given order."""
    both = idx.take(right.argsort(kind="stable"))
    cut = len(idx) - np.count_nonzero(right)
    return both[:cut], both[cut:]


def _fit_tree(xb, grad, rows, others, params, n_feat_try, rng, edges):
    """Least-squares tree on ``grad`` over ``rows``; returns node list and leaf membership.

    ``xb`` holds the bins, one row per feature.  ``others`` are rows that the tree is not
    fitted to; each leaf is returned as (node, its fitted rows, its other rows).
    """
    nodes = [{"feature": -1, "threshold": 0.0, "left": -1, "right": -1, "value": 0.0}]
    frontier = [(0, rows, others, 0)]
    leaves = []
    n_features = len(xb)
    width = max(len(e) for e in edges) + 1
    begin = (np.arange(n_feat_try) * width)[:, None]
    while frontier:
        node_id, idx, rest, depth = frontier.pop()
        if depth >= params.depth or len(idx) < 2:
            leaves.append((node_id, idx, rest))
            continue
        g = grad[idx]
        total, count = g.sum(), len(idx)
        feats = rng.permutation(n_features)[:n_feat_try]
        b = xb[feats].take(idx, axis=1)
        place = (b + begin).ravel()
        s = np.bincount(place, np.concatenate([g] * n_feat_try), n_feat_try * width).reshape(n_feat_try, width)
        c = np.bincount(place, minlength=n_feat_try * width).reshape(n_feat_try, width)
        cs, cc = s.cumsum(axis=1)[:, :-1], c.cumsum(axis=1)[:, :-1]
        rc = count - cc
        gain = cs * cs / np.maximum(cc, 1) + (total - cs) ** 2 / np.maximum(rc, 1)
        gain[(cc == 0) | (rc == 0)] = -np.inf
        best = (0.0, -1, -1)
        for i, k in enumerate(gain.argmax(axis=1) if width > 1 else ()):
            improvement = gain[i, k] - total * total / count
            if improvement > best[0] + 1e-12:
                best = (improvement, i, int(k))
        if best[1] < 0:
            leaves.append((node_id, idx, rest))
            continue
        f, k = int(feats[best[1]]), best[2]
        (left, right), (rest_left, rest_right) = _parted(idx, b[best[1]] > k), _parted(rest, xb[f].take(rest) > k)
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes[node_id].update(feature=f, threshold=float(edges[f][k]), left=left_id, right=right_id)
        nodes.append({"feature": -1, "threshold": 0.0, "left": -1, "right": -1, "value": 0.0})
        nodes.append({"feature": -1, "threshold": 0.0, "left": -1, "right": -1, "value": 0.0})
        frontier.append((left_id, left, rest_left, depth + 1))
        frontier.append((right_id, right, rest_right, depth + 1))
    return nodes, leaves


def predict_nodes(nodes_by_tree: list[list[dict]], init: float, rate: float, x: np.ndarray) -> np.ndarray:
    """Prediction of a fitted model for the rows of ``x`` (features in training order)."""
    out = np.full(len(x), init, dtype="float64")
    columns, rows = np.ascontiguousarray(x.T).ravel(), np.arange(len(x))
    for nodes in nodes_by_tree:
        out += rate * _tree_values(nodes, columns, rows)
    return out


def _tree_values(nodes: list[dict], columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The leaf value of every row; ``columns`` holds one feature after the other."""
    feat = np.array([nd["feature"] for nd in nodes], dtype=np.int64)
    inner = feat >= 0
    thr = np.array([nd["threshold"] for nd in nodes], dtype="float64")
    own = np.arange(len(nodes))  # a leaf leads to itself
    steps = np.where(inner, [[nd["right"] for nd in nodes], [nd["left"] for nd in nodes]], own).T.ravel()
    begin = np.where(inner, feat, 0) * len(rows)
    pos = np.zeros(len(rows), dtype=np.int64)
    while inner.take(pos).any():
        pos = steps.take(2 * pos + (columns.take(begin.take(pos) + rows) <= thr.take(pos)))
    return np.array([nd["value"] for nd in nodes], dtype="float64").take(pos)


def fit_huber(x: np.ndarray, y: np.ndarray, params: HuberParams) -> tuple[float, list[list[dict]]]:
    """(initial value, trees) of a Huber boosting model with early stopping."""
    return fit_and_predict(x, y, params)[:2]


def fit_and_predict(x: np.ndarray, y: np.ndarray, params: HuberParams) -> tuple[float, list[list[dict]], np.ndarray]:
    """As ``fit_huber``, and the model's predictions for the rows of ``x``, which fitting has found already."""
    rng = np.random.RandomState(params.seed)
    n, n_features = x.shape
    order = rng.permutation(n)
    n_val = int(np.floor(params.validation * n)) if n >= 10 else 0
    val, fit_rows = order[:n_val], order[n_val:]
    if params.max_features == "sqrt":
        n_try = max(1, int(np.sqrt(n_features)))
    else:
        n_try = min(n_features, int(params.max_features))
    edges = _bin_edges(x[fit_rows], params.bins)
    xb = np.array([np.searchsorted(edges[j], x[:, j], side="left") for j in range(n_features)], np.min_scalar_type(params.bins))
    init = float(np.median(y[fit_rows]))
    pred = np.full(n, init)
    trees: list[list[dict]] = []
    best_loss, since_best, best_len, best_pred = np.inf, 0, 0, pred
    n_sub = max(1, int(round(params.subsample * len(fit_rows))))
    for _ in range(params.max_trees):
        resid = y - pred
        delta = _quantile(np.abs(resid[fit_rows]), params.alpha)
        grad = np.clip(resid, -delta, delta)
        sub = fit_rows[rng.permutation(len(fit_rows))[:n_sub]]
        unused = np.ones(n, bool)
        unused[sub] = False
        nodes, leaves = _fit_tree(xb, grad, sub, np.flatnonzero(unused), params, n_try, rng, edges)
        for node_id, idx, rest in leaves:
            r = resid[idx]
            if len(r) == 0:
                continue
            med = _median(r)
            value = med + float(np.mean(np.clip(r - med, -delta, delta)))
            nodes[node_id]["value"] = value
            pred[idx] += params.rate * value
            pred[rest] += params.rate * value
        trees.append(nodes)
        if n_val:
            loss = _huber_loss(y[val] - pred[val], delta)
            if loss + params.tol < best_loss:
                best_loss, since_best, best_len, best_pred = loss, 0, len(trees), pred.copy()
            else:
                since_best += 1
                if since_best >= params.patience:
                    break
    if n_val and best_len:
        trees, pred = trees[: max(best_len, 1)], best_pred
    return init, trees, pred


def model_rows(group_key, init: float, rate: float, trees: list[list[dict]]) -> list[tuple]:
    """Flat rows (key, tree, node, feature, threshold, left, right, value); tree -1 holds init and rate."""
    rows = [(group_key, -1, 0, -1, rate, -1, -1, init)]
    for t, nodes in enumerate(trees):
        for i, nd in enumerate(nodes):
            rows.append((group_key, t, i, nd["feature"], nd["threshold"], nd["left"], nd["right"], nd["value"]))
    return rows


def model_from_rows(rows) -> tuple[float, float, list[list[dict]]]:
    """Inverse of ``model_rows`` for one key: (init, rate, trees)."""
    init, rate = 0.0, 1.0
    by_tree: dict[int, dict[int, dict]] = {}
    for tree, node, feature, threshold, left, right, value in rows:
        if tree < 0:
            init, rate = float(value), float(threshold)
            continue
        by_tree.setdefault(int(tree), {})[int(node)] = {
            "feature": int(feature), "threshold": float(threshold), "left": int(left), "right": int(right), "value": float(value)
        }
    trees = [[nodes[i] for i in sorted(nodes)] for _, nodes in sorted(by_tree.items())]
    return init, rate, trees
