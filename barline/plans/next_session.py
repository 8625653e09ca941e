"""Forecasts of every listed stock's next close, beyond the end of the data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.models.linear import fit_ols_wide, predict
from barline.plans.common import current, instruments
from barline.plans.panel import read_wide_export
from barline.schemas import CORE_STOCK_IDS, INDICATOR_IDS
from barline.session import source_store
from barline.tables import remove_table

PAST_RETURNS = [f"return_{i}" for i in range(5)]
MARKET_RETURNS = [f"market_{i}" for i in INDICATOR_IDS]


def all_closes(spark: SparkSession, root: str) -> DataFrame:
    """Positive closes of all series, those of the core stocks from the wide export."""
    landed = current(spark, root).select("series_id", "trade_date", "close").where(~F.col("series_id").isin(CORE_STOCK_IDS))
    core = instruments(spark, root, "series_id", "symbol").where(F.col("series_id").isin(CORE_STOCK_IDS))
    export = (read_wide_export(spark, root).join(core, "symbol").groupBy("series_id", "trade_date").agg(F.max("close").alias("close")))
    return landed.unionByName(export).where((F.col("close") > 0) & (F.col("close") < float("inf")))


def return_features(closes: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per stock and bar: its last five returns, each indicator's latest return, and the return that follows."""
    w = Window.partitionBy("series_id").orderBy("trade_date")
    returns = closes.withColumn("return_0", F.col("close") / F.lag("close").over(w) - 1)
    own = returns.join(stocks, "series_id", "left_semi").withColumns(
        {f"return_{i}": F.lag("return_0", i).over(w) for i in range(1, 5)} | {
            "next_return": F.lead("return_0").over(w), "is_last": F.lead("trade_date").over(w).isNull()})
    # Every date of the closes, with the returns that indicators have there.
    market = returns.groupBy("trade_date").agg(
        *[F.max(F.when(F.col("series_id") == i, F.col("return_0"))).alias(str(i)) for i in INDICATOR_IDS])
    # One row per calendar date.
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    known = market.select("trade_date", *[F.last(F.col(str(i)), ignorenulls=True).over(so_far).alias(f"market_{i}") for i in INDICATOR_IDS])
    return own.join(known, "trade_date")


def forecast_next(features: DataFrame) -> DataFrame:
    """Fit the return that follows a bar, one least-squares model for all stocks, and forecast from each last bar.

    Stocks whose last bar lacks a feature get no row; nor does any stock if the
    features depend on each other.
    """
    names = PAST_RETURNS + MARKET_RETURNS
    model = fit_ols_wide(features, {"next": ("next_return", names)}, min_rows=len(names) + 1).checkpoint()
    last = features.where("is_last").dropna(subset=names).select(
        F.lit("next").alias("target"), "series_id", F.col("trade_date").alias("as_of"), F.col("close").alias("last_close"),
        F.array(*names).alias("features"))
    return predict(model, last).select("series_id", "as_of", "last_close",
                                       (F.col("last_close") * (1 + F.col("prediction"))).alias("prediction"))


def next_session_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the next close of every stock that is still listed on the latest bar date; written, replacing earlier ones."""
    stocks = instruments(spark, root, "series_id", "kind", "delisted_on").where("kind = 'stock'")
    path = source_store(spark, root, "forecasts", "next_session")
    computed = return_features(all_closes(spark, root), stocks)
    # The fit and the forecasts both need the features; the bars are merged once for them.
    kept = f"{path}_features_{uuid.uuid4().hex}"
    computed.write.parquet(kept)
    features = spark.read.schema(computed.schema).parquet(kept)
    latest = features.where("is_last").agg(F.max("trade_date").alias("latest"))  # one row
    listed = stocks.crossJoin(F.broadcast(latest)).where("delisted_on is null or delisted_on > latest")
    forecast_next(features).join(listed.select("series_id"), "series_id", "left_semi").write.mode("overwrite").parquet(path)
    remove_table(spark, kept)
    return spark.read.parquet(path)
