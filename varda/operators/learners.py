"""Classifiers and regressors trained across the cluster.

MLlib supplies gradient-boosted trees.  What it lacks is built from Spark primitives:

* RBF kernel SVMs use random Fourier features (Rahimi and Recht, 2007): rows are
  mapped to sqrt(2/D) cos(Wx + b) in Arrow batches, then a linear SVM is trained.
* The ReLU networks trained with Adam (Kingma and Ba, 2015) use parameter averaging:
  each Spark job broadcasts the
  current parameters, every partition runs a few local epochs of mini-batch Adam
  over its rows, and the driver averages the returned parameters weighted by row
  counts.  Only parameters (the size of the model) travel to the driver.

Every learner takes a frame with ``features`` (vector) and ``label`` (double) and
returns a frame with ``prediction`` (double).
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    GBTClassifier,
    NaiveBayes,
    OneVsRest,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varda.session import ship_package

SEED = 42
TASK_ROWS = 100_000  # rows that one task trains on in a round
MERGE_STATES = 32  # task results that one task averages before they go to the driver
logger = logging.getLogger(__name__)


# --- MLlib wrappers ------------------------------------------------------------------


def _binary_or_ovr(clf, train: DataFrame, n_classes: int):
    if n_classes <= 2:
        return clf.fit(train)
    return OneVsRest(classifier=clf, parallelism=4).fit(train)


def boosted_trees(train: DataFrame, n_classes: int, trees: int = 100, depth: int = 3, rate: float = 0.1):
    clf = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, stepSize=rate, seed=SEED, lossType="logistic",
                        maxBins=64)
    return _binary_or_ovr(clf, train, n_classes)


def naive_bayes(train: DataFrame):
    return NaiveBayes(labelCol="label", modelType="gaussian").fit(train)


def linear_regressor(train: DataFrame):
    return LinearRegression(labelCol="label", regParam=0.0, solver="l-bfgs", maxIter=500, tol=1e-9,
                            standardization=False).fit(train)


# --- random Fourier features ---------------------------------------------------------------


def feature_variance(train: DataFrame, size: int, features: str = "features") -> float:
    """Variance of all entries of the training design matrix (one aggregation)."""
    arr = vector_to_array(F.col(features))
    row = train.select(F.aggregate(arr, F.lit(0.0), lambda a, x: a + x).alias("s"),
                       F.aggregate(arr, F.lit(0.0), lambda a, x: a + x * x).alias("q")).agg(
        F.sum("s").alias("s"), F.sum("q").alias("q"), F.count(F.lit(1)).alias("n")).collect()[0]
    cells = row["n"] * size
    mean = row["s"] / cells
    return row["q"] / cells - mean * mean


@dataclass
class FourierMap:
    weights: np.ndarray  # D x d
    offsets: np.ndarray  # D

    def project(self, x: np.ndarray) -> np.ndarray:
        return math.sqrt(2.0 / len(self.offsets)) * np.cos(x @ self.weights.T + self.offsets)

    def transform(self, df: DataFrame, features: str = "features", output: str = "rff") -> DataFrame:
        from pyspark.sql.functions import pandas_udf

        ship_package(df.sparkSession)

        @pandas_udf("array<double>")
        def project(col):
            import pandas as pd

            x = np.vstack(col.to_numpy()) if len(col) else np.zeros((0, self.weights.shape[1]))
            return pd.Series(list(self.project(x)))

        return df.withColumn(output, array_to_vector(project(vector_to_array(F.col(features)))))


def fourier_map(d: int, gamma: float, n_components: int = 400, seed: int = SEED) -> FourierMap:
    rng = np.random.RandomState(seed)
    return FourierMap(rng.normal(scale=math.sqrt(2.0 * gamma), size=(n_components, d)), rng.uniform(0, 2 * math.pi, n_components))


# --- parameter averaging with Adam ----------------------------------------------------------


def _relu_forward(params, x, n_layers):
    acts = [x]
    h = x
    for i in range(n_layers):
        z = h @ params[f"W{i}"] + params[f"b{i}"]
        h = np.maximum(z, 0.0) if i < n_layers - 1 else z
        acts.append(h)
    return acts


def _mlp_grads(params, x, y, n_layers, task, alpha):
    acts = _relu_forward(params, x, n_layers)
    out = acts[-1]
    m = len(x)
    if task == "classify":
        out = out - out.max(axis=1, keepdims=True)
        p = np.exp(out)
        p /= p.sum(axis=1, keepdims=True)
        loss = -np.mean(np.log(np.clip(p[np.arange(m), y], 1e-12, None)))
        delta = p
        delta[np.arange(m), y] -= 1.0
        delta /= m
    else:
        diff = out[:, 0] - y
        loss = 0.5 * np.mean(diff * diff)
        delta = (diff / m)[:, None]
    grads = {}
    for i in reversed(range(n_layers)):
        grads[f"W{i}"] = acts[i].T @ delta + alpha * params[f"W{i}"] / m
        grads[f"b{i}"] = delta.sum(axis=0)
        if i > 0:
            delta = (delta @ params[f"W{i}"].T) * (acts[i] > 0)
    return loss, grads


def _adam_step(params, m_state, v_state, grads, t, lr, b1=0.9, b2=0.999, eps=1e-8):
    for k in params:
        m_state[k] = b1 * m_state[k] + (1 - b1) * grads[k]
        v_state[k] = b2 * v_state[k] + (1 - b2) * grads[k] ** 2
        mh = m_state[k] / (1 - b1 ** t)
        vh = v_state[k] / (1 - b2 ** t)
        params[k] = params[k] - lr * mh / (np.sqrt(vh) + eps)


def _unpack(blob: dict, shapes: dict) -> dict:
    return {k: np.array(v, dtype="float64").reshape(shapes[k]) for k, v in blob.items()}


def _local_adam(spec, epochs, batch, seed):
    """mapInPandas body: local Adam epochs over each Arrow batch in turn, for every model key
    in it; yields one row of parameters per key.  Only one batch is held at a time."""

    def run(batches):
        import pandas as pd
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        shapes = spec["shapes"]
        live = {}
        for pdf in batches:
            for g, sub in pdf.groupby("g", sort=True):
                state = spec["state"].get(str(int(g)))
                if state is None:
                    continue
                if g not in live:
                    rng = np.random.RandomState(seed + spec["round"] * 7919 + part * 104729 + int(g) % 100003)
                    live[g] = {"p": _unpack(state["p"], shapes), "m": _unpack(state["m"], shapes),
                               "v": _unpack(state["v"], shapes), "t": state["t"], "n": 0, "loss": 0.0, "rng": rng}
                own = live[g]
                x = np.vstack(sub["x"].to_numpy()).astype("float64")
                y = sub["y"].to_numpy()
                losses = []
                for _ in range(epochs):
                    order = own["rng"].permutation(len(x))
                    for s0 in range(0, len(x), batch):
                        idx = order[s0:s0 + batch]
                        yy = y[idx].astype(np.int64) if spec["task"] == "classify" else y[idx].astype("float64")
                        loss, grads = _mlp_grads(own["p"], x[idx], yy, spec["n_layers"], spec["task"], spec["alpha"])
                        own["t"] += 1
                        _adam_step(own["p"], own["m"], own["v"], grads, own["t"], spec["lr"])
                        losses.append(loss)
                own["n"] += len(x)
                own["loss"] += float(np.mean(losses)) * len(x)
        if live:
            yield pd.DataFrame([_state_row(g, own["n"], own["t"], own["loss"] / own["n"], own) for g, own in live.items()])

    return run


def _state_row(g, n, t, loss, state) -> dict:
    import json

    return {"g": int(g), "n": n, "t": t, "loss": loss,
            "state": json.dumps({part: {k: v.ravel().tolist() for k, v in state[part].items()} for part in ("p", "m", "v")})}


def _average(rows, shapes) -> dict[int, dict]:
    """Parameters, moments and loss of each key, averaged over ``rows`` by their row counts."""
    import json

    found: dict[int, dict] = {}
    for r in rows:
        acc = found.setdefault(r["g"], {"n": 0, "t": 0, "loss": 0.0, **{part: {k: np.zeros(s) for k, s in shapes.items()} for part in "pmv"}})
        acc["n"] += r["n"]
        acc["t"] = max(acc["t"], r["t"])
        share = r["n"] / acc["n"]
        acc["loss"] += share * (r["loss"] - acc["loss"])
        blob = json.loads(r["state"])
        for part in "pmv":
            for k, old in acc[part].items():
                old += share * (np.array(blob[part][k]).reshape(shapes[k]) - old)
    return found


def _merge_states(shapes):
    """mapInPandas body: one averaged row per key of all rows in the partition."""

    def run(batches):
        import pandas as pd

        found = _average((r for pdf in batches for r in pdf.to_dict("records")), shapes)
        if found:
            yield pd.DataFrame([_state_row(g, a["n"], a["t"], a["loss"], a) for g, a in found.items()])

    return run


def _validation_losses(spec):
    """mapInPandas body: summed validation loss and row count per model key."""

    def run(batches):
        import pandas as pd

        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            for g, sub in pdf.groupby("g", sort=True):
                state = spec["state"].get(str(int(g)))
                if state is None:
                    continue
                params = _unpack(state["p"], spec["shapes"])
                x = np.vstack(sub["x"].to_numpy()).astype("float64")
                y = sub["y"].to_numpy()
                pred = _relu_forward(params, x, spec["n_layers"])[-1]
                if spec["task"] == "classify":
                    z = pred - pred.max(axis=1, keepdims=True)
                    p = np.exp(z)
                    p /= p.sum(axis=1, keepdims=True)
                    total = float(-np.log(np.clip(p[np.arange(len(y)), y.astype(np.int64)], 1e-12, None)).sum())
                else:
                    total = float(((pred[:, 0] - y.astype("float64")) ** 2).sum() * 0.5)
                out.append({"g": int(g), "loss": total, "n": len(x)})
            if out:
                yield pd.DataFrame(out)

    return run


def training_partitions(rows: int, cores: int) -> int:
    """Up to eight partitions for small tables, which average better the fewer they are; then one per ``TASK_ROWS`` rows."""
    return max(1, min(cores, 8), -(-rows // TASK_ROWS))


def train_groups_by_averaging(data: DataFrame, init: dict[str, np.ndarray], extra: dict, rounds: int,
                              local_epochs: int, batch: int = 200, lr: float = 1e-3, tol: float = 1e-4,
                              patience: int = 2, validation: DataFrame | None = None,
                              partitions: int | None = None) -> dict[int, dict[str, np.ndarray]]:
    """One model per key ``g`` of ``data`` (columns g, x: array, y), trained by parameter-averaged Adam.

    Every round is one Spark job for all keys: each partition runs ``local_epochs``
    of mini-batch Adam per key on its rows, and each key's parameters are averaged
    weighted by row counts.  Partitions have about ``TASK_ROWS`` rows on large tables.  A key stops when its loss (on ``validation``
    rows of the same key when given, else the training loss) has not improved by
    ``tol`` for ``patience`` rounds; the best parameters are kept.
    """
    from varda.session import checkpointed

    spark = data.sparkSession
    ship_package(spark)
    parts = partitions or training_partitions(data.count(), spark.sparkContext.defaultParallelism)
    staged = checkpointed(data.select(F.col("g").cast("long").alias("g"), "x", "y").repartition(parts))
    keys = sorted(r["g"] for r in staged.select("g").distinct().collect())
    shapes = {k: v.shape for k, v in init.items()}
    state = {g: {"p": {k: v.copy() for k, v in init.items()}, "m": {k: np.zeros_like(v) for k, v in init.items()},
                 "v": {k: np.zeros_like(v) for k, v in init.items()}, "t": 0} for g in keys}
    best = {g: (np.inf, state[g]["p"]) for g in keys}
    since = {g: 0 for g in keys}
    active = set(keys)
    val = None
    if validation is not None:
        val = checkpointed(validation.select(F.col("g").cast("long").alias("g"), "x", "y").repartition(parts))

    def blob(g):
        st = state[g]
        return {"p": {k: v.ravel().tolist() for k, v in st["p"].items()}, "m": {k: v.ravel().tolist() for k, v in st["m"].items()},
                "v": {k: v.ravel().tolist() for k, v in st["v"].items()}, "t": st["t"]}

    for rnd in range(rounds):
        if not active:
            break
        spec = dict(extra, state={str(g): blob(g) for g in active}, shapes=shapes, lr=lr, round=rnd)
        schema = "g long, n long, t long, loss double, state string"
        out = staged.mapInPandas(_local_adam(spec, local_epochs, batch, SEED), schema)
        left = parts
        while left > MERGE_STATES:
            left = -(-left // MERGE_STATES)
            out = out.repartition(left).mapInPandas(_merge_states(shapes), schema)
        train_loss = {}
        for g, mean in _average(out.collect(), shapes).items():
            state[g] = {part: mean[part] for part in ("p", "m", "v", "t")}
            train_loss[g] = mean["loss"]
        if val is not None:
            vspec = dict(extra, state={str(g): {"p": blob(g)["p"]} for g in active}, shapes=shapes)
            vrows = val.mapInPandas(_validation_losses(vspec), "g long, loss double, n long").groupBy("g").agg(
                F.sum("loss").alias("loss"), F.sum("n").alias("n")).collect()
            losses = {r["g"]: r["loss"] / r["n"] for r in vrows}
        else:
            losses = train_loss
        for g in list(active):
            loss = losses.get(g, train_loss.get(g, np.inf))
            if loss + tol < best[g][0]:
                best[g] = (loss, {k: v.copy() for k, v in state[g]["p"].items()})
                since[g] = 0
            else:
                since[g] += 1
                if since[g] >= patience:
                    active.discard(g)
    if active:
        logger.warning("%d of %d models were still improving after %d rounds", len(active), len(keys), rounds)
    if val is not None:
        return {g: best[g][1] for g in keys}
    return {g: state[g]["p"] for g in keys}


def train_by_averaging(data: DataFrame, init: dict[str, np.ndarray], extra: dict, rounds: int,
                       local_epochs: int, batch: int = 200, lr: float = 1e-3, tol: float = 1e-4,
                       patience: int = 2, validation: DataFrame | None = None,
                       partitions: int | None = None) -> dict[str, np.ndarray]:
    """A single model trained by parameter-averaged Adam (``data`` has columns x, y)."""
    one = data.withColumn("g", F.lit(0))
    val = validation.withColumn("g", F.lit(0)) if validation is not None else None
    fitted = train_groups_by_averaging(one, init, extra, rounds, local_epochs, batch, lr, tol, patience, val, partitions)
    return fitted[0]


def glorot(rng, fan_in, fan_out):
    bound = math.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-bound, bound, size=(fan_in, fan_out))


def mlp_init(sizes: list[int], seed: int = SEED) -> dict[str, np.ndarray]:
    rng = np.random.RandomState(seed)
    params = {}
    for i in range(len(sizes) - 1):
        params[f"W{i}"] = glorot(rng, sizes[i], sizes[i + 1])
        params[f"b{i}"] = rng.uniform(-math.sqrt(6.0 / (sizes[i] + sizes[i + 1])), math.sqrt(6.0 / (sizes[i] + sizes[i + 1])), size=sizes[i + 1])
    return params


def mlp_predict_column(params: dict[str, np.ndarray], n_layers: int, task: str, features: str = "features"):
    """pandas UDF column: class index (classify) or value (regress) from the network."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def predict(col):
        import pandas as pd

        if len(col) == 0:
            return pd.Series([], dtype="float64")
        x = np.vstack(col.to_numpy()).astype("float64")
        out = _relu_forward(params, x, n_layers)[-1]
        if task == "classify":
            return pd.Series(np.argmax(out, axis=1).astype("float64"))
        return pd.Series(out[:, 0])

    return predict(vector_to_array(F.col(features)))
