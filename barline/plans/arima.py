"""ARIMA jobs: differencing order, order search, fits, summaries and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.models import arima
from barline.operators import calendar, split
from barline.plans import panel as pj
from barline.plans.calendar import last_train_dates
from barline.plans.common import bars, current, stock_ids
from barline.session import checkpoint_root, source_store, spread_series
from barline.sources.forecasts import store_run
from barline.tables import read_if_present

ARIMA_METHOD = "ARIMA"


def daily_train_closes(spark: SparkSession, root: str) -> DataFrame:
    """Each stock's close on a gap-free daily calendar up to its last training date.

    Days before the first known close are removed.  Output
    ``(series_id, day, value)``.
    """
    cur = spread_series(current(spark, root, stock_ids(spark, root)), "series_id", bars(spark, root).count())
    train = split.time_split(cur.select("series_id", "trade_date", "close")).where(F.col("split") == "train")
    return calendar.resample_daily(train, "close").where(F.col("close").isNotNull()).select(
        "series_id", "day", F.col("close").alias("value"))


def daily_train_table(spark: SparkSession, root: str) -> DataFrame:
    """``daily_train_closes`` checkpointed, for jobs that read it more than once."""
    checkpoint_root(spark)
    return daily_train_closes(spark, root).checkpoint(eager=True)


def differencing_order(spark: SparkSession, root: str) -> DataFrame:
    """Per stock, the differences (0 to 2) its daily train close needs to pass KPSS at 5%."""
    return arima.differencing_order(daily_train_table(spark, root))


def select_arima_order(spark: SparkSession, root: str) -> DataFrame:
    """Per stock, the stepwise order search by AIC with every candidate tried."""
    values = daily_train_table(spark, root)
    return arima.select_orders(values, arima.differencing_order(values))


STORED_FITS = T.StructType([*arima.FIT_SCHEMA.fields, T.StructField("values_mark", T.StringType())])


def stored_arima111(spark: SparkSession, root: str) -> DataFrame:
    """The ARIMA(1,1,1) model of every stock, fitted only where its train values are new or have changed."""
    path = source_store(spark, root, "models", "arima111")
    values = daily_train_table(spark, root)
    mark = F.sum(F.xxhash64("day", "value").cast("decimal(38,0)")).cast("string")
    marks = values.groupBy("series_id").agg(mark.alias("values_mark"))
    stored = read_if_present(spark, path, STORED_FITS)
    known = spark.createDataFrame([], STORED_FITS) if stored is None else stored.join(marks, ["series_id", "values_mark"], "left_semi")
    fitted = arima.fit_arima111(values.join(known.select("series_id"), "series_id", "left_anti")).join(marks, "series_id")
    # Read in full before the table is replaced.
    models = known.unionByName(fitted).checkpoint()
    models.write.mode("overwrite").parquet(path)
    return spark.read.schema(STORED_FITS).parquet(path).drop("values_mark")


def fit_arima_fixed_order(spark: SparkSession, root: str) -> DataFrame:
    """Per stock, ARIMA(1,1,1) without constant by exact Gaussian likelihood."""
    return stored_arima111(spark, root).drop("last_value", "next_diff")


def arima_fit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stock, the model at its chosen order: coefficients, errors and diagnostics."""
    values = daily_train_table(spark, root)
    chosen = arima.select_orders(values, arima.differencing_order(values)).where("chosen")
    return arima.summarize_fits(values, chosen)


def dated_arima111_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """ARIMA(1,1,1) forecasts with standard errors, dated on calendar days, from the stored models."""
    last = last_train_dates(current(spark, root, stock_ids(spark, root)))
    dates = calendar.future_dates(last.where(F.col("n_train") >= 1), "n_test")
    return arima.forecast_arima111(stored_arima111(spark, root), dates)


def forecast_arima_fixed_order(spark: SparkSession, root: str) -> DataFrame:
    """Per stock, ARIMA(1,1,1) forecasts from the last train day over its test horizon,
    laid on calendar days."""
    return dated_arima111_forecasts(spark, root).select("series_id", "step", "forecast_date",
                                                         "prediction")


# Two-sided 95% quantile of the standard normal distribution.
Z95 = 1.959963984540054


def arima_interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per stock, how often the 95% ARIMA(1,1,1) prediction interval holds the actual close.

    Intervals are ``prediction -/+ 1.96 std_error`` from the fitted model; they
    pair with the current bar's close on the forecast day (weekend days have
    none).  Output: pairs, covered pairs, coverage and the mean interval width.
    """
    fc = dated_arima111_forecasts(spark, root)
    actual = current(spark, root, stock_ids(spark, root)).select(
        "series_id", F.col("trade_date").alias("forecast_date"), "close").where(F.col("close").isNotNull())
    pairs = fc.join(actual, ["series_id", "forecast_date"])
    half = F.lit(Z95) * F.col("std_error")
    inside = (F.col("close") >= F.col("prediction") - half) & (F.col("close") <= F.col("prediction") + half)
    return pairs.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(inside).alias("covered"),
        (F.count_if(inside) / F.count(F.lit(1))).alias("coverage"),
        F.avg(F.lit(2.0) * half).alias("mean_width"))


def panel_daily_closes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Each core stock's processed close over train dates on a daily calendar, and
    its horizon: the number of test dates, counted from the last train date."""
    lab = pj.stored_panel(spark, root)
    per_target = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("value"))
                                     for t in pj.TARGETS])).alias("_t")
    rows = lab.select("trade_date", "split", per_target).select("_t.target", "trade_date", "split",
                                                                "_t.value")
    train = rows.where(F.col("split") == "train")
    daily = calendar.resample_daily(train, "value", key="target").where(F.col("value").isNotNull())
    horizons = rows.groupBy("target").agg(
        F.count_if(F.col("split") == "test").alias("horizon"),
        F.max(F.when(F.col("split") == "train", F.col("trade_date"))).alias("last_train_date"))
    return daily, horizons


def arima_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """Per core stock: automatic ARIMA on the daily-filled processed train close,
    forecast over the test horizon in calendar days, written by method and target."""
    daily, horizons = panel_daily_closes(spark, root)
    preds = arima.auto_arima_forecast(daily, horizons)
    dated = preds.join(horizons, "target").select(
        F.lit(ARIMA_METHOD).alias("method"), "target",
        F.date_add("last_train_date", F.col("step")).alias("trade_date"), "prediction")
    return store_run(spark, dated, pj.panel_store(spark, root, "forecasts", ARIMA_METHOD))



