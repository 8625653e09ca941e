"""Inputs shared by the jobs: the stored tables of a folder and the current bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators.current import current_bars
from barline.operators.small import broadcast_if_small
from barline.tables import load_table


def bars(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "daily_bars")


def current(spark: SparkSession, root: str, series: DataFrame | None = None) -> DataFrame:
    """Current bars of the folder's landed rows (see ``operators.current``).

    With ``series`` (a frame of ``series_id``) only those series are merged:
    the landed rows are filtered before the aggregation, which is exact
    because the series id is part of the grouping key.
    """
    rows = bars(spark, root)
    if series is not None:
        rows = rows.join(series, "series_id", "left_semi")
    return current_bars(rows)


def trade_dates(spark: SparkSession, root: str, series: DataFrame | None = None) -> DataFrame:
    """Trade dates of the landed rows, optionally of some series only.

    These are exactly the dates of the current bars (every valid landed row
    has a current bar on its date), read from two columns of the landed table
    without computing the current bars.
    """
    rows = bars(spark, root).select("series_id", "trade_date").where(
        F.col("trade_date").isNotNull() & F.col("series_id").isNotNull())
    if series is not None:
        rows = rows.join(series, "series_id", "left_semi")
    return rows.select("trade_date")


def current_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ``(series_id, trade_date)`` pairs that have a current bar.

    Every valid landed row has a current bar on its key, so the keys are the
    distinct keys of the landed rows: a two-column scan and a hash aggregate,
    without merging the bars themselves.
    """
    return bars(spark, root).select("series_id", "trade_date").where(
        F.col("trade_date").isNotNull() & F.col("series_id").isNotNull()).distinct()


def instruments(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """The series catalog, projected, and broadcast when its size allows."""
    cat = load_table(spark, root, "instruments")
    if cols:
        cat = cat.select(*cols)
    return broadcast_if_small(cat)


def stock_ids(spark: SparkSession, root: str) -> DataFrame:
    """Series ids of catalog entries of kind 'stock'."""
    return instruments(spark, root, "series_id", "kind").where(F.col("kind") == "stock") \
        .select("series_id")
