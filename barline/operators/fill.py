"""Gap filling and smoothing along each series' own date order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(by: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*by).orderBy(order)


def forward_fill(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("series_id",),
                 order: str = "trade_date", block: Column | None = None) -> DataFrame:
    """Carry the last non-NULL value forward over gaps of any length.

    Values before a series' first non-NULL value stay NULL.  Filling twice
    changes nothing.  One window per series: its rows must fit one task,
    which holds for daily data (one row per calendar date).

    Longer series are cut into time blocks: ``block`` grows with ``order``, such as
    the hour of a tick.  Every block is filled in a task of its own, and only the
    last known values of each pass on to later blocks.  Keys are not NULL then.
    """
    before = Window.unboundedPreceding
    if block is None:
        w = _window(by, order).rowsBetween(before, 0)
        return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    blocked = df.withColumn("_block", block)
    ends = blocked.groupBy(*by, "_block").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}") for c in cols])
    w = _window(by, "_block").rowsBetween(before, -1)
    carried = ends.select(*by, "_block", *[F.last(f"_last_{c}", ignorenulls=True).over(w).alias(f"_carried_{c}") for c in cols])
    w = _window([*by, "_block"], order).rowsBetween(before, 0)
    return (blocked.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols}).join(carried, [*by, "_block"])
            .select(*[F.coalesce(c, f"_carried_{c}").alias(c) if c in cols else F.col(c) for c in df.columns]))


def trailing_mean(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("series_id",),
                  order: str = "trade_date", rows: int = 2, as_double: bool = True) -> DataFrame:
    """Mean of the non-NULL values in this row and the ``rows - 1`` rows before it.

    NULL only when all of them are NULL; present values change too.  This is
    the "two-row mean" of the preparation step, a smoothing, not a fill.
    """
    w = _window(by, order).rowsBetween(1 - rows, 0)
    out = {}
    for c in cols:
        v = F.col(c).cast("double") if as_double else F.col(c)
        out[c] = F.avg(v).over(w)
    return df.withColumns(out)
