"""What landed forecasts are good for: blending their methods, trading on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.functions import clean_method
from barline.plans.common import current
from barline.plans.forecasts import landed_forecasts
from barline.session import source_store

SERIES_KEY = ["run_id", "series_id", "target"]


def is_finite(column: str) -> Column:
    return F.abs(column) < float("inf")


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One finite prediction per run, method, series, target and day: the latest written, then the larger."""
    rows = forecasts.where(is_finite("prediction")).withColumns({
        "method": clean_method("method"), "trade_date": F.to_date("forecast_date")})
    return (rows.groupBy(*SERIES_KEY, "method", "trade_date")
            .agg(F.max(F.struct("written_at", "prediction")).alias("latest"))
            .select(*SERIES_KEY, "method", "trade_date", "latest.prediction"))


def blend(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """One forecast per day from those of all methods, each weighted by its accuracy on earlier days.

    The weight is one over the mean squared error of the days before.  Methods without
    such a day count only where no method has one, and then equally; methods without
    any error leave the others out.  ``methods`` tells how many were used.
    """
    earlier = (Window.partitionBy(*SERIES_KEY, "method").orderBy("trade_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    error = F.col("close") - F.col("prediction")
    rated = (forecasts.join(closes.select("series_id", "trade_date", "close"), ["series_id", "trade_date"], "left")
             .withColumn("past", F.avg(error * error).over(earlier)))
    p, past = F.col("prediction"), F.col("past")
    flawless = past == 0
    weighted = F.try_divide(F.sum(F.when(past > 0, p / past)), F.sum(F.when(past > 0, 1 / past)))
    blended = F.coalesce(F.avg(F.when(flawless, p)), weighted, F.avg(p))
    used = F.when(F.count_if(flawless) > 0, F.count_if(flawless)).when(F.count(past) > 0, F.count(past)).otherwise(F.count("*"))
    # Rounding must not carry the blend beyond the forecasts.
    return rated.groupBy(*SERIES_KEY, "trade_date").agg(
        used.alias("methods"), F.greatest(F.min(p), F.least(F.max(p), blended)).alias("prediction"))


def blend_forecast_methods(spark: SparkSession, root: str) -> DataFrame:
    """Blend the methods of every landed run; the blended forecasts are written, replacing earlier ones."""
    closes = current(spark, root).where(is_finite("close"))
    path = source_store(spark, root, "forecasts", "blended")
    blend(latest_forecasts(landed_forecasts(spark, root)), closes).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def trading_value(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """How forecasts would have done as advice to hold a stock for a day or not.

    ``closes`` are positive.  A forecast above the previous close buys.  Per run, method,
    series and target: the share of days whose direction was called right, the growth of
    money that follows the advice and of money that stays in the stock, and the squared
    error relative to that of repeating the previous close.
    """
    previous = F.lag("close").over(Window.partitionBy("series_id").orderBy("trade_date"))
    days = closes.select("series_id", "trade_date", "close", previous.alias("previous")).where("previous is not null")
    rises, bought = F.col("close") > F.col("previous"), F.col("prediction") > F.col("previous")
    growth = F.col("close") / F.col("previous")
    missed, moved = F.col("close") - F.col("prediction"), F.col("close") - F.col("previous")
    return forecasts.join(days, ["series_id", "trade_date"]).groupBy("run_id", "method", "series_id", "target").agg(
        F.count("*").alias("n"), F.avg((rises == bought).cast("int")).alias("hit_rate"),
        F.product(F.when(bought, growth).otherwise(1.0)).alias("strategy_growth"), F.product(growth).alias("hold_growth"),
        F.try_divide(F.sum(missed * missed), F.sum(moved * moved)).alias("error_ratio"))


def forecast_trading_value(spark: SparkSession, root: str) -> DataFrame:
    """Judge every landed forecast run by the trades that it would have advised."""
    closes = current(spark, root).where(is_finite("close") & (F.col("close") > 0))
    return trading_value(latest_forecasts(landed_forecasts(spark, root)), closes)
