"""Calendars: numbering trade dates, aligning series on them, daily resampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.operators.small import broadcast_if_small


def date_index(dates: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Distinct dates numbered ``0 .. D-1`` in order, each row also carrying ``D``.

    The table has one row per distinct date, so it is bounded by the length of
    the calendar (a few hundred rows per year), not by the data volume.
    """
    d = dates.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    whole = Window.partitionBy()
    return d.select(
        date_col,
        (F.row_number().over(whole.orderBy(date_col)) - 1).alias("date_idx"),
        F.count(F.lit(1)).over(whole).alias("n_dates"),
    )


def align_series(bars: DataFrame, value_cols: Sequence[str], key: str = "series_id",
                 date_col: str = "trade_date", calendar: DataFrame | None = None,
                 keep_index: bool = False) -> DataFrame:
    """Give every series a row for every calendar date, NULL where it has no bar.

    ``bars`` holds at most one row per ``(key, date)``; the calendar defaults
    to the distinct dates of ``bars``.  Instead of pairing every series with
    every date, each bar is stretched over the calendar dates up to the
    series' next bar (the first bar also back to the first calendar date), so
    one window per series builds the grid.  The calendar is broadcast behind a
    size check.  Output: ``key, date_col, *value_cols``, values only on the
    dates of the series' own bars; with ``keep_index`` also the date's number
    ``date_idx`` and the calendar length ``n_dates``.
    """
    cal = date_index(calendar if calendar is not None else bars, date_col)
    cal = broadcast_if_small(cal, materialize=True)
    w = Window.partitionBy(key).orderBy("date_idx")
    stretched = (
        bars.select(key, date_col, *value_cols)
        .join(cal, date_col)
        .withColumns({
            "_next": F.coalesce(F.lead("date_idx").over(w), F.col("n_dates")),
            "_first": F.row_number().over(w) == 1,
        })
        .withColumn("_from", F.when(F.col("_first"), F.lit(0)).otherwise(F.col("date_idx")))
        .withColumn("_at", F.explode(F.sequence(F.col("_from"), F.col("_next") - 1)))
    )
    own = F.col("_at") == F.col("date_idx")
    grid_dates = cal.select(F.col("date_idx").alias("_at"), F.col(date_col).alias("_grid_date"))
    index = [F.col("_at").alias("date_idx"), "n_dates"] if keep_index else []
    return stretched.join(grid_dates, "_at").select(
        key,
        F.col("_grid_date").alias(date_col),
        *[F.when(own, F.col(c)).alias(c) for c in value_cols],
        *index,
    )


def resample_daily(bars: DataFrame, value_col: str = "close", key: str = "series_id",
                   date_col: str = "trade_date", day_col: str = "day") -> DataFrame:
    """One row per calendar day from each series' first to last bar, gaps filled.

    The value of a day is the bar's value if present, else the last non-NULL
    value before it.  ``observed`` tells whether a bar exists that day.  Every
    bar is stretched over the days up to the series' next bar, so one window
    per series suffices and no calendar table is joined.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    filled = F.last(value_col, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.lead(date_col).over(w)
    stepped = bars.select(key, date_col, value_col).withColumns(
        {"_filled": filled, "_next": F.coalesce(F.date_sub(nxt, 1), F.col(date_col))})
    return stepped.select(
        key,
        F.explode(F.sequence(F.col(date_col), F.col("_next"))).alias(day_col),
        F.col("_filled").alias(value_col),
        F.col(date_col).alias("_bar_date"),
    ).select(key, day_col, value_col, (F.col(day_col) == F.col("_bar_date")).alias("observed"))


def future_dates(last_train: DataFrame, horizon_col: str = "n_test", key: str = "series_id",
                 last_col: str = "last_train_date") -> DataFrame:
    """``horizon`` consecutive calendar days after each series' last training date.

    A horizon counted in trading days is laid on calendar days, weekends
    included.  Series with a horizon below one get no rows.
    """
    return (
        last_train.where(F.col(horizon_col) >= 1)
        .select(key, last_col, F.explode(F.sequence(F.lit(1), F.col(horizon_col).cast("int"))).alias("step"))
        .select(key, "step", F.date_add(F.col(last_col), F.col("step")).alias("forecast_date"))
    )
