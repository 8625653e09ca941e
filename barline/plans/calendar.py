"""Jobs that put series on calendars: alignment, filling, smoothing, resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import calendar, fill, scale, split
from barline.plans.common import current, current_keys, trade_dates
from barline.schemas import BAR_FIELDS
from barline.session import source_store

GRID_COLUMNS = ["series_id", "trade_date", *BAR_FIELDS]


def aligned_grid(cur: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Every series with bars on every date observed by any series, NULL where it has none.

    ``dates``, when given, must hold the same dates as ``cur`` (for instance
    the landed rows' dates, which are cheaper to read than the current bars).
    """
    return calendar.align_series(cur.select(*GRID_COLUMNS), BAR_FIELDS, calendar=dates)


def align_series_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Give every series a row for every date observed by any series."""
    return aligned_grid(current(spark, root), trade_dates(spark, root))


def forward_fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The aligned grid with each field carried forward over gaps of any length."""
    return fill.forward_fill(aligned_grid(current(spark, root), trade_dates(spark, root)), BAR_FIELDS)


def two_row_mean_smooth(spark: SparkSession, root: str) -> DataFrame:
    """The aligned grid with each field replaced by the mean of this and the previous row."""
    return fill.trailing_mean(aligned_grid(current(spark, root), trade_dates(spark, root)), BAR_FIELDS,
                              rows=2)


def prepare_series(cur: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Align, forward-fill, smooth with a two-row mean and min-max scale per series.

    All steps are windows partitioned by series, so after the one shuffle that
    builds the grid the data stays in place.
    """
    grid = aligned_grid(cur, dates)
    filled = fill.forward_fill(grid, BAR_FIELDS)
    smooth = fill.trailing_mean(filled, BAR_FIELDS, rows=2)
    return scale.minmax_scale(smooth, BAR_FIELDS, ["series_id"])


def prepare_all_series(spark: SparkSession, root: str) -> DataFrame:
    """Prepare every series at scale and write the prepared series table."""
    path = source_store(spark, root, "prepared_series")
    prepare_series(current(spark, root), trade_dates(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def resample_calendar_days(spark: SparkSession, root: str) -> DataFrame:
    """Each series on a gap-free daily calendar, new days taking the last close."""
    return calendar.resample_daily(current(spark, root), "close")


def last_train_dates(cur: DataFrame) -> DataFrame:
    """Per series: last training date, ``n_train`` and ``n_test`` of the 80/20 time split."""
    labelled = split.time_split(cur.select("series_id", "trade_date"), ["series_id"])
    return labelled.groupBy("series_id").agg(
        F.max(F.when(F.col("split") == "train", F.col("trade_date"))).alias("last_train_date"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )


def forecast_future_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per series, the calendar days after its last training date, as many as its test size."""
    last = last_train_dates(current_keys(spark, root)).where(F.col("n_train") >= 1)
    return calendar.future_dates(last, "n_test")


def train_bounds_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Scale each series with bounds from its training rows only."""
    cur = current(spark, root).select(*GRID_COLUMNS)
    labelled = split.time_split(cur, ["series_id"])
    scaled = scale.minmax_scale(labelled, BAR_FIELDS, ["series_id"],
                                train_mask=F.col("split") == "train")
    return scaled.select("series_id", "trade_date", "split", *BAR_FIELDS)
