"""Numeric checks of the forecasting models: closed forms, brute force and recovery."""

from __future__ import annotations

import math
import time
import tracemalloc

import numpy as np
import pytest

from barline.models import arima_kernel as K
from barline.models import lstm_kernel as L
from barline.models.linear import fit_ols, predict
from barline.session import ROWS_PER_TASK, spread_series, task_slots


def test_linear_recovers_exact_plane(spark):
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=50), rng.normal(size=50)
    rows = [("T", [float(x), float(z)], float(1 + 2 * x - 3 * z)) for x, z in zip(a, b)]
    df = spark.createDataFrame(rows, "target string, features array<double>, label double").repartition(4)
    m = fit_ols(df, n_features=2).first()
    assert math.isclose(m.intercept, 1.0, abs_tol=1e-10)
    assert np.allclose(m.coefficients, [2.0, -3.0], atol=1e-10)
    assert m.n_train == 50 and math.isclose(m.train_r2, 1.0)
    pred = predict(fit_ols(df, n_features=2), df).collect()
    assert max(abs(r.prediction - r.label) for r in pred) < 1e-9


def test_linear_matches_numpy_lstsq(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 6))
    y = x @ rng.normal(size=6) + 0.5 + rng.normal(size=300)
    rows = [("T", [float(v) for v in xi], float(yi)) for xi, yi in zip(x, y)]
    df = spark.createDataFrame(rows, "target string, features array<double>, label double").repartition(5)
    m = fit_ols(df, n_features=6).first()
    beta = np.linalg.lstsq(np.column_stack([np.ones(300), x]), y, rcond=None)[0]
    assert np.allclose([m.intercept, *m.coefficients], beta, atol=1e-10)


def test_linear_skips_rank_deficient_and_short(spark):
    rows = [("T", [float(i), float(2 * i)], float(i)) for i in range(20)]
    rows += [("S", [float(i), float(i * i)], float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "target string, features array<double>, label double")
    assert fit_ols(df, n_features=2).count() == 0


def _arma(n, phi, theta, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 1)
    x = np.empty(n)
    prev = 0.0
    for i in range(n):
        prev = phi * prev + e[i + 1] + theta * e[i]
        x[i] = prev
    return x


def test_kalman_likelihood_equals_dense_gaussian():
    x = _arma(150, 0.6, 0.3, 0)
    phi, th = 0.6, 0.3
    g0 = (1 + 2 * phi * th + th * th) / (1 - phi * phi)
    g1 = phi * g0 + th
    m = len(x)
    cov = np.array([[g0 if i == j else g1 * phi ** (abs(i - j) - 1) for j in range(m)] for i in range(m)])
    s2 = x @ np.linalg.solve(cov, x) / m
    dense = -0.5 * m * (math.log(2 * math.pi) + math.log(s2) + 1) - 0.5 * np.linalg.slogdet(cov)[1]
    assert math.isclose(K.arma_loglik(x, np.array([phi]), np.array([th]))[0], dense, rel_tol=1e-12)
    assert math.isclose(K.arma11_loglik_grid(x, np.array([phi]), np.array([th]))[0], dense, rel_tol=1e-12)


@pytest.mark.parametrize("phi,theta", [(0.7, 0.0), (0.0, 0.5), (0.5, -0.3)])
def test_arma11_fit_recovers_parameters(phi, theta):
    x = _arma(3000, phi, theta, 2)
    p, t, s2, ll = K.fit_arma11(x)
    assert abs(p - phi) < 0.08 and abs(t - theta) < 0.08 and abs(s2 - 1.0) < 0.08


def test_arma11_fit_finds_global_maximum_on_white_noise():
    x = np.random.default_rng(7).normal(size=800)
    _, _, _, ll = K.fit_arma11(x)
    g = np.tanh(np.linspace(-9, 9, 401))
    pp, tt = (v.ravel() for v in np.meshgrid(g, g, indexing="ij"))
    brute = np.nanmax(K.arma11_loglik_grid(x, pp, tt))
    assert ll >= brute - 1e-9 * abs(brute)


@pytest.mark.parametrize("n", [30, 700])
def test_arma11_sums_give_the_likelihood_of_the_filter(n):
    x = _arma(n, 0.6, -0.4, 5)
    theta = np.tanh(np.linspace(-8, 8, 33))
    phi = np.tile(np.tanh(np.linspace(-7, 7, 15)), (33, 1))
    ssq, logf = K._Arma11Sums(x).total(theta, phi)
    want_ssq, want_logf = K.arma11_filter(x, phi, np.repeat(theta[:, None], 15, axis=1))
    assert np.allclose(ssq, want_ssq, rtol=1e-6) and np.allclose(logf, want_logf, rtol=1e-6, atol=1e-6)


def test_arma11_sums_hold_less_than_one_number_for_each_theta_and_value():
    sums = K._Arma11Sums(np.random.default_rng(7).normal(size=20_000))
    theta = np.linspace(-0.99, 0.99, 100)
    tracemalloc.start()
    sums.total(theta, theta[:, None])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 8 * len(theta) * 20_000 / 10


def test_arma11_fit_takes_less_than_one_filter_pass_over_its_first_grid():
    x = np.random.default_rng(7).normal(size=1000)
    g = np.tanh(np.linspace(-9, 9, 101))
    pp, tt = (v.ravel() for v in np.meshgrid(g, g, indexing="ij"))
    start = time.process_time()
    K.arma11_loglik_grid(x, pp, tt)
    one_pass = time.process_time() - start
    start = time.process_time()
    K.fit_arma11(x)
    assert time.process_time() - start < one_pass


def test_next_value_after_an_arma11_fit_is_the_forecast_of_the_general_filter():
    x = _arma(200, 0.7, -0.9, 3)
    want = K.arma_forecast(x, np.array([0.7]), np.array([-0.9]), 1)[0]
    assert math.isclose(K.arma11_at(x, 0.7, -0.9)[2], want, rel_tol=1e-9)


def test_forecasts_of_random_walks_repeat_or_extend():
    assert np.allclose(K.integrate(np.array([7.0]), K.arma_forecast(np.array([1.0, -1.0]), np.array([]),
                                                                    np.array([]), 3), 1), [7, 7, 7])
    assert np.allclose(K.integrate(np.array([5.0, 7.0]), np.zeros(3), 2), [9, 11, 13])


def test_tasks_grow_with_the_rows_of_all_series(spark):
    rows = spark.range(10).withColumnRenamed("id", "series_id")
    assert spread_series(rows, "series_id", 10).rdd.getNumPartitions() == task_slots(spark)
    many = 1000 * ROWS_PER_TASK
    assert spread_series(rows, "series_id", many).rdd.getNumPartitions() == 1000


def test_kpss_orders():
    rng = np.random.default_rng(3)
    e = rng.normal(size=600)
    assert K.choose_d(e) == 0
    assert K.choose_d(np.cumsum(e)) == 1
    assert K.kpss(np.full(10, 3.0)) is None


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    p = L.init_params(3, units=4, dense=3, seed=1)
    x, y = rng.normal(size=(5, 6, 3)), rng.normal(size=5)
    _, g = L.gradients(p, x, y)
    for k in p:
        idx = tuple(rng.integers(0, s) for s in p[k].shape)
        old = p[k][idx]
        p[k][idx] = old + 1e-6
        up, _ = L.gradients(p, x, y)
        p[k][idx] = old - 1e-6
        down, _ = L.gradients(p, x, y)
        p[k][idx] = old
        num = (up - down) / 2e-6
        # Central differences with h = 1e-6 carry about 1e-10 of rounding noise,
        # so tiny gradients are compared absolutely, larger ones relatively.
        assert abs(num - g[k][idx]) <= 1e-8 + 1e-5 * (abs(num) + abs(g[k][idx]))


def test_lstm_size_seed_and_learning():
    assert L.flatten(L.init_params(73)).size == 46301
    rng = np.random.default_rng(5)
    n = 240
    signal = np.sin(np.arange(n) / 4.0)
    feats = np.column_stack([signal, rng.normal(size=n)])
    x = L.frames_from_rows(feats, 8)
    y = signal[8:]
    p1, loss1, val1 = L.train(x, y, epochs=8, seed=3, units=8, dense=4)
    p2, loss2, _ = L.train(x, y, epochs=8, seed=3, units=8, dense=4)
    assert loss1 == loss2
    assert loss1[-1] < loss1[0] and len(val1) == 8


def test_forecast_errors_closed_forms():
    h = 6
    walk = K.forecast_std_errors(np.array([]), np.array([]), 2.0, h, 1)
    assert np.allclose(walk, np.sqrt(2.0 * np.arange(1, h + 1)))
    ar = K.forecast_std_errors(np.array([0.5]), np.array([]), 1.0, h, 0)
    assert np.allclose(ar ** 2, np.cumsum(0.25 ** np.arange(h)))
    ma = K.forecast_std_errors(np.array([]), np.array([0.4]), 1.0, 3, 0)
    assert np.allclose(ma ** 2, [1.0, 1.16, 1.16])


def test_forecast_errors_match_simulation():
    rng = np.random.default_rng(9)
    phi, theta, h, reps = 0.5, 0.3, 5, 40000
    # Paths of an ARIMA(1,1,1) from a known state (last difference and shock 0):
    # only the h new shocks move the level, so its spread is the forecast error.
    e = rng.normal(size=(reps, h))
    x = np.zeros(reps)
    prev_e = np.zeros(reps)
    level = np.zeros(reps)
    for s in range(h):
        x = phi * x + e[:, s] + theta * prev_e
        prev_e = e[:, s]
        level = level + x
    se = K.forecast_std_errors(np.array([phi]), np.array([theta]), 1.0, h, 1)[-1]
    assert abs(np.std(level) - se) / se < 0.02


def _autocovariances(phi, theta, lags, terms=3000):
    psi = np.zeros(terms)
    psi[0] = 1.0
    for j in range(1, terms):
        v = theta[j - 1] if j - 1 < len(theta) else 0.0
        for i in range(1, min(j, len(phi)) + 1):
            v += phi[i - 1] * psi[j - i]
        psi[j] = v
    return np.array([np.sum(psi[:terms - k] * psi[k:]) for k in range(lags)])


@pytest.mark.parametrize("phi,theta", [([0.5, -0.2], [0.4]), ([0.3, 0.2], [-0.5, 0.2]), ([], [0.7])])
def test_general_arma_likelihood_equals_dense_gaussian(phi, theta):
    x = np.random.default_rng(2).normal(size=300)
    g = _autocovariances(phi, theta, len(x))
    cov = g[np.abs(np.subtract.outer(np.arange(len(x)), np.arange(len(x))))]
    s2 = x @ np.linalg.solve(cov, x) / len(x)
    dense = -0.5 * len(x) * (math.log(2 * math.pi) + math.log(s2) + 1) - 0.5 * np.linalg.slogdet(cov)[1]
    assert math.isclose(K.arma_loglik(x, np.array(phi), np.array(theta))[0], dense, rel_tol=1e-10)


@pytest.mark.parametrize("phi,theta", [([], []), ([0.5], []), ([], [0.999]), ([1.2, -0.4], [0.3]), ([0.3], [0.5, -0.2, 0.1])])
@pytest.mark.parametrize("n", [3, 400])
def test_likelihood_without_the_filter_equals_that_of_the_filter(phi, theta, n):
    x = _arma(n, 0.6, 0.3, 4)
    want = K.arma_loglik(x, np.array(phi), np.array(theta))[:2]
    assert np.allclose(K.arma_fit_quality(x, np.array(phi), np.array(theta)), want, rtol=1e-10)


def test_likelihood_outside_the_invertible_region_falls_back_to_the_filter():
    x = _arma(200, 0.6, 0.3, 4)
    want = K.arma_loglik(x, np.array([0.4]), np.array([1.3]))[0]
    assert math.isclose(K.arma_fit_quality(x, np.array([0.4]), np.array([1.3]))[0], want, rel_tol=1e-12)


def test_fitting_an_order_takes_less_than_fifty_filter_passes():
    x = _arma(1500, 0.6, 0.3, 4)
    start = time.process_time()
    for _ in range(50):
        K.arma_loglik(x, np.array([0.5, 0.1]), np.array([0.9, 0.05]))
    passes = time.process_time() - start
    start = time.process_time()
    K.fit_arma(x, 2, 2, False)
    assert time.process_time() - start < passes
