"""Jobs over the stored panel: the joint forecast and the scoring of stored runs."""

from __future__ import annotations

import datetime as dt
import logging
import math

import numpy as np

from frames import data_dir

from barline.models import arima_kernel as K
from barline.models.arima import fit_arima111
from barline.plans import panel, stored
from barline.sources.forecasts import store_run

DAY = dt.date(2024, 1, 1)


def closes(spark, values, train):
    rows = [(DAY + dt.timedelta(i), "train" if i < train else "test", *(None if v is None else float(v) for v in y))
            for i, y in enumerate(values)]
    return spark.createDataFrame(rows, "trade_date date, split string, a double, b double").repartition(3)


def test_joint_forecast_equals_numpy(spark):
    rng = np.random.default_rng(3)
    y = rng.normal(size=(60, 2)).tolist()
    y[20][1] = None  # a gap breaks two pairs
    y[49][0] = None  # the last train date is incomplete: the forecast starts one date earlier
    got = {(r.target, r.trade_date): r.prediction for r in stored.forecast_var(closes(spark, y, 50), ["a", "b"]).collect()}
    pairs = [(y[i - 1], y[i]) for i in range(1, 50) if None not in y[i - 1] + y[i]]
    x = np.array([[1.0, *p] for p, _ in pairs])
    beta = np.linalg.lstsq(x, np.array([n for _, n in pairs]), rcond=None)[0]
    state, expected = np.array(y[48]), {}
    for i in range(49, 60):
        state = np.r_[1.0, state] @ beta
        if i >= 50:
            expected |= {(t, DAY + dt.timedelta(i)): v for t, v in zip("ab", state)}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9, abs_tol=1e-12) for k in got)


def test_joint_forecast_of_dependent_or_no_rows_is_empty(spark):
    same = [(i % 7, 2 * (i % 7)) for i in range(40)]
    assert stored.forecast_var(closes(spark, same, 30), ["a", "b"]).count() == 0
    assert stored.forecast_var(closes(spark, same, 30).where("false"), ["a", "b"]).count() == 0


def test_joint_forecast_covers_all_test_dates(spark):
    folder = data_dir("sf0.001")
    run = stored.var_forecast_run(spark, folder)
    dates = stored.stored_closes(spark, folder).where("split = 'test'").count()
    assert run.count() in (0, len(panel.TARGETS) * dates)


def test_stored_runs_are_scored_and_missing_ones_reported(spark, scratch_dir, caplog):
    folder, target = data_dir("sf0.001"), panel.TARGETS[0]
    test = [r for r in stored.stored_closes(spark, folder).where("split = 'test'").collect() if r[target] is not None]
    rows = [("M", target, r.trade_date, r[target] + (0.5 if i % 2 else -0.25)) for i, r in enumerate(test)]
    run = spark.createDataFrame(rows, "method string, target string, trade_date date, prediction double")
    store_run(spark, run, f"{scratch_dir}/run")
    with caplog.at_level(logging.WARNING):
        got = stored.score_stored_runs(spark, folder, f"{scratch_dir}/run", ["M"]).collect()
    error = np.array([0.5 if i % 2 else -0.25 for i in range(len(test))])
    actual = np.array([r[target] for r in test])
    assert [(r.method, r.target, r.n) for r in got] == [("M", target, len(test))]
    assert math.isclose(got[0].mse, (error ** 2).mean()) and math.isclose(got[0].mae, np.abs(error).mean())
    assert math.isclose(got[0].r2, 1 - (error ** 2).sum() / ((actual - actual.mean()) ** 2).sum())
    assert len(caplog.records) == len(panel.TARGETS) - 1


def test_series_without_a_likelihood_bound_are_constant(spark):
    rows = [(1, i, 5 + 0.1 * i) for i in range(40)] + [(2, i, 5.0 + i % 2) for i in range(40)]
    fits = fit_arima111(spark.createDataFrame(rows, "series_id long, day int, value double")).collect()
    assert {(r.series_id, r.status, r.loglik) for r in fits} == {(1, "constant", None), (2, "constant", None)}
    assert not K.unbounded_likelihood(np.array([1.0, 1.0, -1.0, 1.0]), 1.0)
