"""Jobs over landed bars and current bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.functions import path_safe_name
from barline.operators import profile, scale, split
from barline.operators.current import CURRENT_COLUMNS, current_bars
from barline.plans.common import bars, current, current_keys, instruments
from barline.schemas import BAR_FIELDS, DAILY_BARS
from barline.session import source_store
from barline.sources import bars as bar_source
from barline.sources import csv as csv_source

BAR_VALUES = ["series_id", "trade_date", "open", "high", "low", "close", "volume"]


def land_bar_files(spark: SparkSession, root: str) -> DataFrame:
    """Land every delivered ``.csv`` bar file in the bar store; a file name keeps
    only its newest delivery.  Returns the store read back."""
    return bar_source.land_bar_files(spark, bars(spark, root), source_store(spark, root, "bar_files"))


def read_bars_declared_schema(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows read with the declared schema; rows without series or date are
    written to the quarantine table and left out."""
    valid, quarantine = bar_source.validate_bars(bars(spark, root))
    quarantine.write.mode("overwrite").parquet(source_store(spark, root, "quarantine", "declared_schema"))
    return valid


def write_current_bars(spark: SparkSession, landed: DataFrame, path: str) -> DataFrame:
    """Write the current-bar table, partitioned by trade month, and read it back.

    Header lines go to a quarantine table beside it.  A later delivery is an
    upsert: see ``streaming.bars.upsert_batch``, which rewrites only the
    months it touches.
    """
    landed.where(F.col("trade_date").isNull()) \
        .select("source_file", "load_id", "loaded_at", "series_id", "ticker") \
        .write.mode("overwrite").parquet(path + "_quarantine")
    cur = current_bars(landed).withColumn("month", F.date_format("trade_date", "yyyy-MM"))
    cur.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)
    return read_current_table(spark, path)


def read_current_table(spark: SparkSession, path: str) -> DataFrame:
    fields = {f.name: f for f in DAILY_BARS.fields}
    schema = T.StructType([fields[c] for c in CURRENT_COLUMNS] + [T.StructField("month", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*CURRENT_COLUMNS)


def clean_bar_history(spark: SparkSession, root: str) -> DataFrame:
    """One current bar per series and trade date, the latest delivery winning;
    written as the current-bar table."""
    return write_current_bars(spark, bars(spark, root), source_store(spark, root, "current_bars"))


def read_indicator_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the per-indicator files, each named by the folder of its file."""
    return bar_source.indicator_rows(bars(spark, root))


def raw_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values in every column of the landed rows, repeats included."""
    return profile.null_counts(bars(spark, root))


def export_current_bars_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write current bars as header CSV into one folder, replacing it, and read them back."""
    path = source_store(spark, root, "exports", "current_bars_csv")
    return csv_source.round_trip_csv(spark, current(spark, root).select(*BAR_VALUES), path,
                                     DAILY_BARS)


def select_bar_history(spark: SparkSession, root: str, venue: str = "XNAS",
                       start: dt.date = dt.date(2022, 1, 1),
                       end: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Current bars of the stocks listed on ``venue`` from ``start`` up to, not including, ``end``."""
    picked = instruments(spark, root, "series_id", "kind", "venue") \
        .where((F.col("kind") == "stock") & (F.col("venue") == venue)).select("series_id")
    cur = current(spark, root, picked)
    return cur.where((F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") < F.lit(end))) \
        .select(*BAR_VALUES)


def tag_series_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Vendor ticker, display name and a path-safe name for every series with bars."""
    ids = current_keys(spark, root).select("series_id").distinct()
    cat = instruments(spark, root, "series_id", "vendor_ticker", "display_name")
    return ids.join(cat, "series_id", "left").select(
        "series_id", "vendor_ticker", "display_name", path_safe_name("display_name").alias("path_name"))


def close_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Date and close of every stock series: the data behind the price-trend chart."""
    cat = instruments(spark, root, "series_id", "symbol", "kind").where(F.col("kind") == "stock")
    return current(spark, root, cat.select("series_id")).where(F.col("close").isNotNull()) \
        .join(cat, "series_id").select("series_id", "symbol", "trade_date", "close")


def preview_first_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` current bars by trade date, then series id."""
    return profile.preview(current(spark, root).select(*BAR_VALUES), ["trade_date", "series_id"], n)


def _long_fields(cur: DataFrame) -> DataFrame:
    return profile.to_long(cur, BAR_FIELDS, ["series_id"])


def explore_bar_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per series and field: rows, missing values and summary statistics with quartiles."""
    return profile.describe(_long_fields(current(spark, root)), ["series_id", "field"])


def series_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Min and max of each field per series: the bounds that scale and unscale it."""
    return scale.column_bounds(current(spark, root), BAR_FIELDS, ["series_id"])


def minmax_scale_series(spark: SparkSession, root: str) -> DataFrame:
    """Every current bar with its fields scaled to 0..1 by the series' own bounds."""
    cur = current(spark, root).select(*BAR_VALUES)
    return scale.minmax_scale(cur, BAR_FIELDS, ["series_id"])


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per series: bars, train size at 80% and the test size that sets the horizon."""
    return split.split_sizes(current_keys(spark, root), ["series_id"])


def time_split_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Each series' earliest 80% of bars labelled train, the rest test."""
    return split.time_split(current_keys(spark, root), ["series_id"])


def holdout_except(spark: SparkSession, root: str) -> DataFrame:
    """Current bars minus the training rows, compared on whole rows."""
    cur = current(spark, root).select(*BAR_VALUES)
    train = split.time_split(cur, ["series_id"]).where(F.col("split") == "train").select(*BAR_VALUES)
    return split.holdout(cur, train)


def bar_conflict_report(spark: SparkSession, root: str) -> DataFrame:
    """Series-days delivered with conflicting values, the spread of their closes and the winner."""
    valid = bar_source.with_nan_as_null(bars(spark, root).where(
        F.col("trade_date").isNotNull() & F.col("series_id").isNotNull()))
    return profile.conflicts(valid)


def approx_series_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate close quartiles per series, within a 1% rank error, in bounded memory."""
    return profile.approx_quartiles(current(spark, root), "close", ["series_id"], accuracy=1000)


def approx_daily_series_count(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of series with a close on each trading date."""
    cur = current(spark, root).where(F.col("close").isNotNull())
    return profile.approx_distinct_per(cur, "trade_date", "series_id", rsd=0.01, alias="series")


def series_return_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per series: log-return count, mean, volatility (daily and annual) and maximum
    drawdown of its current closes, a profile independent of the price level."""
    return profile.return_profile(current(spark, root))
