"""Min-max bounds and scaling per series and field."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _scaled(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``; NULL when the bounds are equal or missing."""
    return F.when(hi > lo, (x - lo) / (hi - lo))


def column_bounds(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("series_id",),
                  field_col: str = "field") -> DataFrame:
    """Min and max of each column per group, ignoring NULL, as rows ``(by, field, min, max)``."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = df.groupBy(*by).agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__min`, `{c}__max`" for c in cols)
    return wide.selectExpr(*[f"`{b}`" for b in by],
                           f"stack({len(cols)}, {stack}) as ({field_col}, min, max)")


def minmax_scale(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("series_id",),
                 train_mask: Column | None = None) -> DataFrame:
    """Scale columns to ``(x - min) / (max - min)`` per group; NULL stays NULL.

    Bounds come from window aggregates over the group, so data already
    partitioned by the group scales without another shuffle or join.  With
    ``train_mask`` the bounds use only rows where the mask holds (bounds from
    the training rows, applied to every row), so test extremes do not leak.
    A constant column, or one without values, scales to NULL.
    """
    w = Window.partitionBy(*by)
    out = {}
    for c in cols:
        v = F.col(c).cast("double")
        src = v if train_mask is None else F.when(train_mask, v)
        out[c] = _scaled(v, F.min(src).over(w), F.max(src).over(w))
    return df.withColumns(out)


def unscale(x: Column, lo: Column, hi: Column) -> Column:
    """Map a scaled value back to the units its bounds came from."""
    return x * (hi - lo) + lo
