"""Jobs without expected-result SQL, checked against brute-force computations in pandas and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from frames import data_dir, duck_query, spark_frame

from barline.models import arima_kernel as K
from barline.operators.panel import feature_columns
from barline.plans import arima, linear, panel
from barline.plans.expected import expected_sql


def exact_current(folder: str) -> pd.DataFrame:
    return duck_query(folder, expected_sql("clean_bar_history"))


def test_differencing_order_matches_numpy(spark):
    folder = data_dir("sf0.01")
    values = spark_frame(arima.daily_train_closes(spark, folder))
    got = spark_frame(arima.differencing_order(spark, folder)).set_index("series_id")
    for sid, g in values.groupby("series_id"):
        y = g.sort_values("day").value.to_numpy()
        d = K.choose_d(y)
        z = np.diff(y, n=d) if d else y
        stat = K.kpss(z)
        row = got.loc[sid]
        assert row.d == d and row.n == len(z)
        assert (stat is None and pd.isna(row.kpss)) or math.isclose(stat, row.kpss, rel_tol=1e-9)


def test_fixed_order_fit_and_forecast_agree_with_kernel(spark):
    folder = data_dir("sf0.001")
    values = spark_frame(arima.daily_train_closes(spark, folder))
    fits = spark_frame(arima.fit_arima_fixed_order(spark, folder)).set_index("series_id")
    preds = spark_frame(arima.forecast_arima_fixed_order(spark, folder))
    for sid, g in values.groupby("series_id"):
        y = g.sort_values("day").value.to_numpy()
        row = fits.loc[sid]
        if len(y) < 30:
            assert row.status == "short"
            continue
        x = np.diff(y)
        ll = K.arma11_loglik_grid(x, np.array([row.phi]), np.array([row.theta]))[0]
        assert math.isclose(ll, row.loglik, rel_tol=1e-9)
        mine = preds[preds.series_id == sid].sort_values("step")
        want = K.integrate(y, K.arma_forecast(x, np.array([row.phi]), np.array([row.theta]), len(mine)), 1)
        assert np.allclose(mine.prediction.to_numpy(), want, rtol=1e-6)


def _wide_panel(folder: str) -> pd.DataFrame:
    long = duck_query(folder, expected_sql("build_processed_panel"))
    long["col"] = long.series + "_" + long.field
    wide = long.pivot_table(index="trade_date", columns="col", values="value", dropna=False).sort_index()
    return wide.reindex(columns=[f"{s}_{f}" for s in panel.PANEL_SERIES
                                 for f in ("Close", "High", "Low", "Open", "Volume")])


def _ols(x, y):
    design = np.column_stack([np.ones(len(y)), x])
    if len(y) < design.shape[1] + 1 or np.linalg.matrix_rank(design) < design.shape[1]:
        return None
    return np.linalg.lstsq(design, y, rcond=None)[0]


@pytest.mark.parametrize("lagged", [False, True])
def test_panel_forecasts_match_numpy(spark, lagged):
    folder = data_dir("sf0.01")
    wide = _wide_panel(folder)
    n_train = len(wide) * 4 // 5
    job = linear.lagged_linear_forecast if lagged else linear.linear_forecast_run
    got = spark_frame(job(spark, folder))
    for t in panel.TARGETS:
        feats = feature_columns(panel.PANEL_SERIES, t)
        x = wide[feats].shift(1) if lagged else wide[feats]
        y = wide[t]
        train = pd.concat([x, y], axis=1).iloc[:n_train].dropna()
        beta = _ols(train[feats].to_numpy(), train[t].to_numpy())
        mine = got[got.target == t].set_index("trade_date").sort_index()
        if beta is None:
            assert mine.empty
            continue
        test = x.iloc[n_train:].dropna()
        want = beta[0] + test.to_numpy() @ beta[1:]
        assert list(mine.index) == [pd.Timestamp(d).date() for d in test.index]
        assert np.allclose(mine.prediction.to_numpy(), want, atol=1e-8)


def test_feature_vectors_round_trip(spark):
    folder = data_dir("sf0.001")
    cols = spark_frame(panel.select_feature_columns(spark, folder))
    assert cols.groupby("target").size().eq(73).all()
    assert not (cols.feature == "R10Y_Volume").any() and not (cols.feature == cols.target).any()
    vectors = panel.assemble_feature_vectors(spark, folder)
    expanded = panel.expand_feature_vectors(spark, folder)
    from pyspark.sql import functions as F
    packed = expanded.groupBy("target", "trade_date").agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "value"))).alias("p")) \
        .select("target", "trade_date", F.transform("p", lambda s: s["value"]).alias("features"))
    assert packed.exceptAll(vectors).count() == 0 and vectors.exceptAll(packed).count() == 0


def test_training_frames_match_panel(spark):
    folder = data_dir("sf0.01")
    wide = _wide_panel(folder)
    n_train = len(wide) * 4 // 5
    train = wide.iloc[:n_train]
    frames = spark_frame(panel.lstm_training_frames(spark, folder))
    assert len(frames) == 9 * max(0, n_train - 60)
    t = panel.TARGETS[3]
    feats = feature_columns(panel.PANEL_SERIES, t)
    sample = frames[frames.target == t].sort_values("trade_date").iloc[[0, 100, -1]]
    for _, r in sample.iterrows():
        pos = list(train.index).index(pd.Timestamp(r.trade_date)) if isinstance(train.index[0], pd.Timestamp) \
            else list(train.index).index(r.trade_date)
        want = train[feats].iloc[pos - 60:pos].to_numpy()
        got = np.array([[np.nan if v is None else v for v in row] for row in r.x], dtype=float)
        assert np.allclose(got, want, equal_nan=True)
        label = train[t].iloc[pos]
        assert (pd.isna(label) and r.y is None) or math.isclose(label, r.y)


def test_panel_fill_all_leaves_no_gaps_after_first_values(spark):
    from pyspark.sql import functions as F
    folder = data_dir("sf0.001")
    rows = panel.processed_series(spark, folder, fill="all")
    # After a series' first value, filling every series leaves no missing day.
    from pyspark.sql import Window
    w = Window.partitionBy("series").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    seen = rows.withColumn("_any", F.count("close").over(w))
    assert seen.where((F.col("_any") > 0) & F.col("close").isNull()).count() == 0
    stocks_only = panel.processed_series(spark, folder)
    assert stocks_only.count() == rows.count()


def test_expanding_backtest_matches_numpy(spark):
    folder = data_dir("sf0.01")
    wide = _wide_panel(folder)
    n_train = len(wide) * 4 // 5
    got = spark_frame(linear.rolling_origin_backtest(spark, folder))
    t = panel.TARGETS[2]
    feats = feature_columns(panel.PANEL_SERIES, t)
    data = pd.concat([wide[feats].shift(1), wide[t]], axis=1)
    data["is_test"] = np.arange(len(data)) >= n_train
    data = data.dropna()
    mine = got[got.target == t].set_index("trade_date").sort_index()
    checked = 0
    for day in list(mine.index)[::40]:
        pos = list(data.index).index(pd.Timestamp(day)) if isinstance(data.index[0], pd.Timestamp) \
            else list(data.index).index(day)
        before = data.iloc[:pos]
        beta = _ols(before[feats].to_numpy(), before[t].to_numpy())
        want = beta[0] + data[feats].iloc[pos].to_numpy() @ beta[1:]
        assert math.isclose(mine.loc[day, "prediction"], want, rel_tol=1e-7, abs_tol=1e-9)
        assert mine.loc[day, "n_train"] == pos
        checked += 1
    assert checked > 0 and mine.index.min() >= (data.index[data.is_test][0].date()
                                                 if hasattr(data.index[0], "date") else data.index[data.is_test][0])
