"""Models that several targets or later jobs share, and panels stored to be joined."""

from __future__ import annotations

import numpy as np
from frames import data_dir, spark_frame
from pyspark.sql import functions as F

from barline.models import arima_kernel as K
from barline.models.arima import fit_arima111, forecast_arima111
from barline.models.linear import fit_ols, fit_ols_wide
from barline.plans import arima, panel
from barline.session import source_store


def test_shared_factor_equals_a_fit_for_each_target(spark):
    made = np.random.default_rng(4)
    values = made.normal(size=(300, 5)) @ made.normal(size=(5, 5)) + 0.1 * made.normal(size=(300, 5))
    rows = [tuple(None if made.random() < 0.1 else float(x) for x in row) for row in values]
    wide = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(4)
    equations = {"one": ("a", ["b", "c", "d"]), "two": ("b", ["a", "c", "d", "e"]), "copy": ("a", ["a", "b"])}
    found = {r.target: r for r in fit_ols_wide(wide, equations).collect()}
    for target, (label, features) in equations.items():
        long = (wide.dropna(subset=list({label, *features}))
                .select(F.lit(target).alias("target"), F.array(*features).alias("features"), F.col(label).alias("label")))
        want = fit_ols(long, len(features)).first()
        assert found[target].n_train == want.n_train
        assert np.allclose([found[target].intercept, found[target].train_r2, *found[target].coefficients],
                           [want.intercept, want.train_r2, *want.coefficients], rtol=1e-9, atol=1e-12)
    assert fit_ols_wide(wide.limit(3), equations).count() == 0


def test_forecasts_from_the_fitted_state_equal_the_filter(spark):
    made = np.random.default_rng(6)
    series = {i: np.cumsum(made.normal(size=80) + 0.5 * np.roll(made.normal(size=80), 1)) for i in range(3)}
    rows = [(i, k, float(v)) for i, y in series.items() for k, v in enumerate(y)] + [(9, k, 2.0 * k) for k in range(40)]
    fits = fit_arima111(spark.createDataFrame(rows, "series_id long, day int, value double")).checkpoint()
    steps = spark.createDataFrame([(i, h) for i in (0, 1, 2, 9) for h in range(1, 31)], "series_id long, step int")
    got = spark_frame(forecast_arima111(fits, steps)).sort_values(["series_id", "step"])
    assert set(got.series_id) == {0, 1, 2}  # the straight line has no fit
    for fit in fits.where("status = 'ok'").collect():
        y, own = series[fit.series_id], got[got.series_id == fit.series_id]
        phi, theta = np.array([fit.phi]), np.array([fit.theta])
        assert np.allclose(own.prediction, K.integrate(y, K.arma_forecast(np.diff(y), phi, theta, 30), 1), rtol=1e-6)
        assert np.allclose(own.std_error, K.forecast_std_errors(phi, theta, fit.sigma2, 30, 1), rtol=1e-6)


def test_unchanged_series_are_not_fitted_again(spark):
    folder = data_dir("sf0.001")
    first = spark_frame(arima.fit_arima_fixed_order(spark, folder))
    path = source_store(spark, folder, "models", "arima111")
    marked = spark.read.schema(arima.STORED_FITS).parquet(path).withColumn("loglik", F.lit(-1.5)).checkpoint()
    # One series' values count as changed.
    other = marked.withColumn("values_mark", F.when(F.col("series_id") == int(first.series_id.min()), "0").otherwise(F.col("values_mark")))
    other.write.mode("overwrite").parquet(path)
    again = spark_frame(arima.fit_arima_fixed_order(spark, folder)).set_index("series_id").loglik
    changed = again.pop(first.series_id.min())
    assert (again == -1.5).all() and len(again) == len(first) - 1
    assert changed != -1.5
    marked.where("false").write.mode("overwrite").parquet(path)


def test_daily_train_closes_read_the_bars_once(spark, scratch_dir):
    days = [f"2024-01-{d:02}" for d in (1, 2, 4, 8, 9, 10)]
    closes = [None, 2.0, None, 5.0, 6.0, 7.0]
    bars = spark.createDataFrame([(7, d, c, 1) for d, c in zip(days, closes)] + [(8, "2024-01-01", 3.0, 1)],
                                 "series_id long, trade_date string, close double, load_id long")
    bars.withColumn("trade_date", F.to_date("trade_date")).write.parquet(f"{scratch_dir}/daily_bars.parquet")
    spark.createDataFrame([(7, "stock"), (8, "stock")], "series_id long, kind string").write.parquet(f"{scratch_dir}/instruments.parquet")
    daily = arima.daily_train_closes(spark, scratch_dir)
    # Four of six bars train; a series of one bar has none to train on.
    assert sorted((r.series_id, r.day.day, r.value) for r in daily.collect()) == [(7, d, 2.0) for d in range(2, 8)] + [(7, 8, 5.0)]
    plan = daily._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [series_id#") == 2  # the bars and the catalog


def test_stored_panels_join_without_a_shuffle(spark):
    folder = data_dir("sf0.001")
    merged = panel.merge_market_panel(spark, folder)
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    got = spark_frame(merged).set_index("trade_date").sort_index()
    stocks, indicators = panel.panel_inputs(spark, folder)
    stocks, indicators = spark_frame(stocks), spark_frame(indicators)
    assert set(got.index) == set(stocks.trade_date) | set(indicators.trade_date) and got.index.is_unique
    assert got.shape[1] == 75
    for rows, name in ((stocks.groupby(["series", "trade_date"]).close.max(), "{}_Close"),
                       (indicators.set_index(["series", "trade_date"]).close, "market_{}_Close")):
        for (series, day), close in rows.dropna().items():
            assert got.loc[day, name.format(series)] == close
