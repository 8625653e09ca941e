"""Forecast jobs against direct computations with pandas and numpy."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest
from frames import data_dir, spark_frame
from pyspark.sql import functions as F

from barline.operators.panel import feature_columns
from barline.plans import linear, next_session, panel, stored
from barline.schemas import INDICATOR_IDS


def wide_panel(spark, folder):
    wide = spark_frame(panel.stored_panel(spark, folder)).sort_values("trade_date").reset_index(drop=True)
    return wide.astype({c: float for c in wide.columns if c not in ("trade_date", "split")})


def ridge(x, y, penalty):
    x, y = np.column_stack([np.ones(len(x)), x]), np.asarray(y)
    return np.linalg.solve(x.T @ x + penalty * np.diag([0.0, *[1.0] * (x.shape[1] - 1)]), x.T @ y)


def squared_errors(beta, x, y):
    return (np.asarray(y) - beta[0] - x @ beta[1:]) ** 2


def test_ridge_penalties_match_normal_equations(spark):
    folder = data_dir("sf0.01")
    got = spark_frame(linear.tune_ridge_penalty(spark, folder)).set_index(["target", "penalty"])
    wide = wide_panel(spark, folder)
    assert len(got) == len(panel.TARGETS) * len(linear.PENALTIES)
    assert (got.groupby("target").chosen.sum() == 1).all()
    for target in panel.TARGETS[::4]:
        names = feature_columns(panel.PANEL_SERIES, target)
        rows = pd.concat([wide[names].shift(1), wide[target].rename("y"), wide["split"]], axis=1).dropna()
        train, test = rows[rows.split == "train"], rows[rows.split == "test"]
        x, y = train[names].to_numpy(), train.y.to_numpy()
        block = 6 * np.arange(len(train)) // len(train)
        for penalty in (0.01, 10.0):
            errors = np.concatenate([squared_errors(ridge(x[block < b], y[block < b], penalty), x[block == b], y[block == b])
                                     for b in range(1, 6)])
            row = got.loc[target, penalty]
            assert row.n == len(train) and np.isclose(row.validation_mse, errors.mean(), rtol=1e-6)
            assert np.isclose(row.test_mse, squared_errors(ridge(x, y, penalty), test[names].to_numpy(), test.y).mean(), rtol=1e-6)
        best = got.loc[target].sort_values("validation_mse").index[0]
        assert got.loc[target, best].chosen


def test_next_session_matches_numpy(spark):
    folder = data_dir("sf0.001")
    got = spark_frame(next_session.next_session_forecast(spark, folder)).set_index("series_id")
    closes = spark_frame(next_session.all_closes(spark, folder)).sort_values(["series_id", "trade_date"])
    closes["r0"] = closes.close / closes.groupby("series_id").close.shift() - 1
    for i in range(1, 5):
        closes[f"r{i}"] = closes.groupby("series_id").r0.shift(i)
    closes["following"] = closes.groupby("series_id").r0.shift(-1)
    dates = pd.Index(sorted(closes.trade_date.unique()))
    for i in INDICATOR_IDS:
        own = closes[closes.series_id == i].set_index("trade_date").r0
        closes[f"m{i}"] = closes.trade_date.map(own.reindex(dates).ffill())
    catalog = spark_frame(spark.read.parquet(f"{folder}/instruments.parquet").where("kind = 'stock'")).set_index("series_id")
    stocks = closes[closes.series_id.isin(catalog.index)]
    names = [f"r{i}" for i in range(5)] + [f"m{i}" for i in INDICATOR_IDS]
    train = stocks.dropna(subset=[*names, "following"])
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(train)), train[names]]), train.following, rcond=None)[0]
    last = stocks.groupby("series_id").tail(1).dropna(subset=names).set_index("series_id")
    gone = catalog.delisted_on.reindex(last.index)
    last = last[[d is None or pd.isna(d) or d > stocks.trade_date.max() for d in gone]]
    assert set(got.index) == set(last.index) and len(last)
    want = last.close * (1 + beta[0] + last[names].to_numpy() @ beta[1:])
    assert np.allclose(got.prediction.reindex(last.index), want, rtol=1e-9) and (got.as_of.reindex(last.index) == last.trade_date).all()


def test_next_session_merges_the_bars_once(spark, monkeypatch):
    folder = data_dir("sf0.001")
    computed, rows = spark.sparkContext.accumulator(0), []
    features = next_session.return_features

    def counted(closes, stocks):
        def count(batches):
            for batch in batches:
                computed.add(batch.num_rows)
                yield batch
        rows.append(features(closes, stocks))
        return rows[0].mapInArrow(count, rows[0].schema)

    monkeypatch.setattr(next_session, "return_features", counted)
    next_session.next_session_forecast(spark, folder).collect()
    assert computed.value == len(rows[0].collect()) > 0
    plan = rows[0]._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[[^\n]*loaded_at", plan)) == 1


def test_return_features_of_gaps_and_first_bars(spark):
    day = lambda n: dt.date(2024, 1, n)
    index = INDICATOR_IDS[0]
    closes = spark.createDataFrame([(1, day(1), 10.0), (1, day(3), 11.0), (1, day(4), 22.0), (2, day(5), 5.0), (9, day(2), 1.0),
                                    (index, day(1), 4.0), (index, day(2), 5.0), (index, day(5), 10.0)],
                                   "series_id long, trade_date date, close double")
    found = next_session.return_features(closes, spark.createDataFrame([(1,), (1,), (2,), (None,)], "series_id long"))
    got = {(r.series_id, r.trade_date.day): (r.return_0, r.return_1, r.next_return, r.is_last, r[f"market_{index}"], r[f"market_{INDICATOR_IDS[1]}"])
           for r in found.collect()}
    near = lambda x: pytest.approx(x) if isinstance(x, float) else x
    want = {(1, 1): (None, None, 0.1, False, None, None), (1, 3): (0.1, None, 1.0, False, 0.25, None),
            (1, 4): (1.0, 0.1, None, True, 0.25, None), (2, 5): (None, None, None, True, 1.0, None)}
    assert got == {k: tuple(map(near, v)) for k, v in want.items()}


def test_linear_models_match_numpy_and_unscale(spark):
    folder = data_dir("sf0.01")
    wide = wide_panel(spark, folder)
    models = spark_frame(linear.fit_linear_models(spark, folder)).set_index("target")
    prices = spark_frame(linear.unscale_panel_forecasts(spark, folder))
    for target in panel.TARGETS[::4]:
        names = feature_columns(panel.PANEL_SERIES, target)
        train = wide[wide.split == "train"].dropna(subset=[*names, target])
        assert models.loc[target, "n_train"] == len(train)
        fitted = models.loc[target, "intercept"] + train[names].to_numpy() @ np.array(models.loc[target, "coefficients"])
        x = np.column_stack([np.ones(len(train)), train[names]])
        assert np.allclose(fitted, x @ np.linalg.lstsq(x, train[target], rcond=None)[0], atol=1e-7)
        # Scaled and unscaled values lie on one line, that of the actual closes.
        own = prices[prices.target == target].set_index("trade_date").dropna()
        scaled = wide.set_index("trade_date")[target].reindex(own.index)
        slope, start = np.polyfit(scaled, own.actual.astype(float), 1)
        assert np.allclose(own.price, start + slope * own.prediction, rtol=1e-6)


def test_scoring_frames_are_the_dates_before(spark):
    folder = data_dir("sf0.001")
    test = wide_panel(spark, folder).query("split == 'test'").reset_index(drop=True)
    target = panel.TARGETS[3]
    frames = panel.lstm_scoring_frames(spark, folder).where(F.col("target") == target).orderBy("trade_date")
    names = feature_columns(panel.PANEL_SERIES, target)
    assert [r.trade_date for r in frames.select("trade_date").collect()] == list(test.trade_date[panel.FRAME_LENGTH:])
    first = frames.first()
    if first is not None:
        assert np.allclose(np.array(first.x, float), test[names].to_numpy()[:panel.FRAME_LENGTH], equal_nan=True)


def test_saved_runs_are_scored_without_fitting(spark, monkeypatch):
    folder = data_dir("sf0.001")
    # Stand-ins for three of the jobs keep the test short; the fourth has run before.
    stored.var_forecast_run(spark, folder)

    def saved(method):
        def job(spark, folder):
            closes = stored.stored_closes(spark, folder).where("split = 'test'").unpivot(["trade_date"], panel.TARGETS[:2], "target", "prediction")
            stored.fc.store_run(spark, closes.select(F.lit(method).alias("method"), "target", "trade_date", (F.col("prediction") + 0.5).alias("prediction")),
                                panel.panel_store(spark, folder, "forecasts", method))
        return job

    def unexpected(spark, folder):
        raise AssertionError("ran again")

    methods = {"A": saved("A"), "B": saved("B"), stored.VAR_METHOD: unexpected}
    monkeypatch.setattr(stored, "SAVED_RUNS", methods)
    first = spark_frame(stored.score_saved_runs(spark, folder))
    assert set(first.method) - {"var1"} == {"a", "b"} and np.allclose(first[first.method == "a"].mae, 0.5)
    monkeypatch.setattr(stored, "SAVED_RUNS", dict.fromkeys(methods, unexpected))
    again = spark_frame(stored.score_saved_runs(spark, folder))
    assert len(again) == len(first)
