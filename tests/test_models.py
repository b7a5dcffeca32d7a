import numpy as np
import pytest
from varda.operators.boosting import HuberParams, fit_and_predict, fit_huber, model_from_rows, model_rows, predict_nodes


def test_huber_boosting_beats_median_and_reloads_exactly():
    rng = np.random.RandomState(0)
    x = rng.uniform(-2, 2, size=(800, 4))
    y = 3 * x[:, 0] - 2 * x[:, 1] ** 2 + rng.normal(scale=0.2, size=800)
    y[:20] += 50  # outliers invented for the test
    params = HuberParams(max_trees=200)
    init, trees = fit_huber(x, y, params)
    pred = predict_nodes(trees, init, params.rate, x)
    clean = slice(20, None)
    assert np.mean(np.abs(y[clean] - pred[clean])) < 0.5 * np.mean(np.abs(y[clean] - np.median(y)))
    rows = model_rows(1, init, params.rate, trees)
    init2, rate2, trees2 = model_from_rows([r[1:] for r in rows])
    assert np.array_equal(predict_nodes(trees2, init2, rate2, x), pred)


def test_boosting_returns_the_predictions_of_the_trees_it_keeps():
    rng = np.random.RandomState(4)
    x = rng.normal(size=(400, 5))
    y = 3 * x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=400)
    for params in (HuberParams(max_trees=400), HuberParams(max_trees=30, validation=0.0)):
        init, trees, found = fit_and_predict(x, y, params)
        assert np.array_equal(found, predict_nodes(trees, init, params.rate, x))
        assert np.mean(np.abs(y - found)) < np.mean(np.abs(y - init))
