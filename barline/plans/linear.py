"""Linear forecasting jobs: the per-stock close-on-open slice and the panel models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.functions import error_metrics
from barline.models.linear import fit_ols_wide, predict, validate_ridge
from barline.operators import calendar, fill, scale, split
from barline.operators import panel as op
from barline.plans import panel as pj
from barline.plans.common import current, stock_ids, trade_dates
from barline.session import source_store
from barline.sources.forecasts import store_run


def prepared_stock_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Stocks' open and close aligned on the stock calendar, filled, smoothed,
    scaled per series and split at 80% of the calendar's dates."""
    stocks = stock_ids(spark, root)
    cur = current(spark, root, stocks)
    grid = calendar.align_series(cur.select("series_id", "trade_date", "open", "close"),
                                 ["open", "close"], keep_index=True,
                                 calendar=trade_dates(spark, root, stocks))
    filled = fill.forward_fill(grid, ["open", "close"])
    smooth = fill.trailing_mean(filled, ["open", "close"])
    scaled = scale.minmax_scale(smooth, ["open", "close"], ["series_id"])
    return split.date_cutoff_split(scaled)


def close_on_open_predictions(prepared: DataFrame) -> DataFrame:
    """Fit ``close = a + b open`` on each series' training dates and predict its test dates.

    The fit is a pair of window aggregates over the series, so it needs no
    model table and no join.  Series with under two training pairs or a
    constant open are left out.
    """
    w = Window.partitionBy("series_id")
    both = F.col("open").isNotNull() & F.col("close").isNotNull()
    is_train = (F.col("split") == "train") & both
    fitted = prepared.withColumns({
        "_n": F.count(F.when(is_train, 1)).over(w),
        "_b": F.regr_slope(F.when(is_train, F.col("close")), F.when(is_train, F.col("open"))).over(w),
        "_a": F.regr_intercept(F.when(is_train, F.col("close")), F.when(is_train, F.col("open"))).over(w),
    })
    kept = fitted.where((F.col("split") == "test") & both & (F.col("_n") >= 2) & F.col("_b").isNotNull())
    return kept.select("series_id", "trade_date", F.col("close").alias("actual"),
                       (F.col("_a") + F.col("_b") * F.col("open")).alias("prediction"))


def close_on_open_slice(spark: SparkSession, root: str) -> DataFrame:
    """For every stock, regress its prepared close on its prepared open over the
    first 80% of calendar dates and score the rest."""
    preds = close_on_open_predictions(prepared_stock_pairs(spark, root))
    return preds.groupBy("series_id").agg(*error_metrics("actual", "prediction"))


def series_linear_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The per-date forecasts behind ``close_on_open_slice``, written partitioned by series."""
    path = source_store(spark, root, "forecasts", "close_on_open")
    preds = close_on_open_predictions(prepared_stock_pairs(spark, root))
    preds.hint("rebalance", "series_id").write.mode("overwrite").partitionBy("series_id").parquet(path)
    schema = "trade_date date, actual double, prediction double, series_id long"
    return spark.read.schema(schema).parquet(path).select("series_id", "trade_date", "actual", "prediction")


# Method labels of the panel forecasts.
LINEAR_METHOD = "linear"
LAGGED_METHOD = "linear_lag1"


def panel_rows(labelled: DataFrame, lagged: bool = False) -> tuple[DataFrame, dict[str, tuple[str, list[str]]]]:
    """One row per date, and for each target its label and its 73 feature columns there.

    ``lagged`` features are those of the previous date.  They come from an equi-join
    of the panel with itself shifted by one date number, so no window runs over the
    whole panel.
    """
    prefix = ""
    if lagged:
        prefix = "_prev_"
        before = labelled.select((F.col("date_idx") + 1).alias("date_idx"),
                                 *[F.col(c).alias(prefix + c) for c in op.panel_columns(pj.PANEL_SERIES)])
        labelled = labelled.select("date_idx", "trade_date", "split", *pj.TARGETS).join(before, "date_idx")
    return labelled, {t: (t, [prefix + c for c in op.feature_columns(pj.PANEL_SERIES, t)]) for t in pj.TARGETS}


def panel_vectors(labelled: DataFrame, lagged: bool = False) -> DataFrame:
    """Per target and date: split, label and the 73 features (same-day or previous date)."""
    rows, equations = panel_rows(labelled, lagged)
    per_target = F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(label).alias("label"), F.array(*features).alias("features"))
        for t, (label, features) in equations.items()])).alias("_t")
    return rows.select("trade_date", "split", per_target) \
        .select("_t.target", "trade_date", "split", "_t.label", "_t.features")


def _complete(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.forall("features", lambda x: x.isNotNull()))


def fit_panel_models(labelled: DataFrame, lagged: bool = False) -> DataFrame:
    """One least-squares model per target over its complete training rows."""
    rows, equations = panel_rows(labelled, lagged)
    return fit_ols_wide(rows.where(F.col("split") == "train"), equations)


def forecast_panel(vectors: DataFrame, models: DataFrame, method: str) -> DataFrame:
    """Predictions for every complete test row of a fitted target."""
    test = _complete(vectors).where(F.col("split") == "test")
    return predict(models, test).select(F.lit(method).alias("method"), "target", "trade_date",
                                        "prediction")


def fit_linear_models(spark: SparkSession, root: str) -> DataFrame:
    """Per core stock target, the least-squares model on its 73 same-day features."""
    return fit_panel_models(pj.stored_panel(spark, root))


def linear_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """Fit each core stock's close on the other same-day panel columns and predict test dates.

    The models are written first (one row per target) and read back for
    scoring, so the fit runs once; the forecasts are written partitioned by
    method and target, and the stored forecasts are returned.
    """
    labelled = pj.stored_panel(spark, root)
    models_path = pj.panel_store(spark, root, "models", LINEAR_METHOD)
    fit_panel_models(labelled).write.mode("overwrite").parquet(models_path)
    models = spark.read.parquet(models_path)
    path = pj.panel_store(spark, root, "forecasts", LINEAR_METHOD)
    return store_run(spark, forecast_panel(panel_vectors(labelled), models, LINEAR_METHOD), path)


def lagged_linear_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Least squares on the previous panel date's features: a true one-day-ahead forecast."""
    labelled = pj.stored_panel(spark, root)
    models = fit_panel_models(labelled, lagged=True).checkpoint(eager=True)
    return forecast_panel(panel_vectors(labelled, lagged=True), models, LAGGED_METHOD)


def unscale_panel_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Linear panel forecasts mapped back to price units with the target column's bounds."""
    labelled = pj.stored_panel(spark, root)
    preds = forecast_panel(panel_vectors(labelled), fit_panel_models(labelled).checkpoint(eager=True), LINEAR_METHOD)
    smooth = op.smoothed_series(*pj.panel_inputs(spark, root))
    w = Window.partitionBy("series")
    closes = smooth.select(
        F.concat("series", F.lit("_Close")).alias("target"), "trade_date",
        F.col("close").alias("actual"),
        F.min("close").over(w).alias("_lo"), F.max("close").over(w).alias("_hi"))
    return preds.join(closes, ["target", "trade_date"], "left").select(
        "target", "trade_date", "prediction",
        scale.unscale(F.col("prediction"), F.col("_lo"), F.col("_hi")).alias("price"),
        "actual")


def rolling_origin_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per core stock and test date: the lagged linear model refitted on every
    earlier complete date (an expanding window) and its one-day-ahead forecast,
    with the actual processed close beside it."""
    from barline.models.linear import expanding_backtest
    vectors = panel_vectors(pj.stored_panel(spark, root), lagged=True)
    rows = _complete(vectors).where(F.col("label").isNotNull())
    return expanding_backtest(rows, n_features=73)


PENALTIES = [0.0001, 0.001, 0.01, 0.1, 1.0, 10.0]
TIME_BLOCKS = 6


def tune_ridge_penalty(spark: SparkSession, root: str) -> DataFrame:
    """Per core stock, validate penalties for the one-day-ahead linear model on six blocks of time.

    The 73 features are nearly collinear, so an unpenalised fit follows their noise.
    Targets with fewer training rows than blocks are left out.
    """
    rows = _complete(panel_vectors(pj.stored_panel(spark, root), lagged=True)).where(F.col("label").isNotNull())
    in_split = Window.partitionBy("target", "split")
    place = F.row_number().over(in_split.orderBy("trade_date")) - 1
    n = F.count("*").over(in_split)
    is_train = F.col("split") == "train"
    block = F.when(is_train, F.floor(F.lit(TIME_BLOCKS) * place / n)).otherwise(-1)
    blocked = (rows.withColumns({"block": block.cast("int"), "_n": n})
               .withColumn("_enough", F.max(F.when(is_train, F.col("_n"))).over(Window.partitionBy("target")) >= TIME_BLOCKS))
    return validate_ridge(blocked.where("_enough"), PENALTIES)
