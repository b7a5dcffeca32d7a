import numpy as np
import pandas as pd

from varda.operators import learners as L


def test_partitions_grow_with_the_rows():
    assert L.training_partitions(1000, 64) == 8
    assert L.training_partitions(50_000_000, 64) * L.TASK_ROWS >= 50_000_000


def test_training_takes_one_batch_at_a_time():
    """The next batch is asked for only after the one before it has been let go."""
    import gc
    import weakref

    rng, seen, held = np.random.RandomState(0), [], []

    def batches():
        for _ in range(4):
            x = rng.normal(size=(50, 2))
            pdf = pd.DataFrame({"g": 0, "x": list(x), "y": (x[:, 0] > 0) * 1.0})
            seen.append(weakref.ref(pdf))
            yield pdf
            del pdf
            gc.collect()
            held.append(sum(r() is not None for r in seen))

    init = {"W0": [0.0] * 4, "b0": [0.0] * 2}
    spec = {"state": {"0": {"p": init, "m": init, "v": init, "t": 0}}, "shapes": {"W0": (2, 2), "b0": (2,)}, "round": 0, "lr": 0.01}
    spec |= {"task": "classify", "n_layers": 1, "alpha": 0.0}
    out = pd.concat(L._local_adam(spec, 2, 25, 0)(batches()))
    assert out["n"].tolist() == [200] and out["t"].tolist() == [16] and max(held) <= 1


def test_many_partitions_learn_one_model(spark):
    rng = np.random.RandomState(1)
    x = rng.normal(size=(2000, 2))
    data = spark.createDataFrame([(r.tolist(), float(r[0] > r[1])) for r in x], "x array<double>, y double")
    settings = {"task": "classify", "n_layers": 1, "alpha": 0.0}
    model = L.train_by_averaging(data, L.mlp_init([2, 2]), settings, rounds=8, local_epochs=5, lr=0.05, partitions=40)
    assert np.mean(np.argmax(x @ model["W0"] + model["b0"], axis=1) == (x[:, 0] > x[:, 1])) > 0.95
