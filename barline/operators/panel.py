"""The processed panel: core stocks and indicators aligned on dates, smoothed and scaled.

Long form ``(series, trade_date, open .. volume)`` is the working shape; the
wide panel (one row per date, ``<series>_<Field>`` columns) is a pivot of it
made only where a model needs it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.operators import calendar, fill, scale
from barline.schemas import BAR_FIELDS, EXCLUDED_FEATURE, WIDE_FIELDS

# Field label of each lower-case bar column, in panel order.
FIELD_LABELS = dict(zip(["close", "high", "low", "open", "volume"], WIDE_FIELDS))


def panel_columns(series_order: Sequence[str]) -> list[str]:
    """Wide panel column names in table order: series by series, fields Close..Volume."""
    return [f"{s}_{f}" for s in series_order for f in WIDE_FIELDS]


def feature_columns(series_order: Sequence[str], target: str,
                    excluded: Sequence[str] = (EXCLUDED_FEATURE,)) -> list[str]:
    """Panel columns a target is regressed on: all but the target and the exclusions."""
    return [c for c in panel_columns(series_order) if c != target and c not in excluded]


def stock_targets(stocks: Sequence[str]) -> list[str]:
    return [f"{s}_Close" for s in stocks]


def collapse_repeated_dates(bars: DataFrame, key: str = "series") -> DataFrame:
    """One row per series and date: repeated export dates keep each field's largest value.

    The rule is order-free, so the result does not depend on the row order of
    a file with repeated dates.
    """
    return bars.groupBy(key, "trade_date").agg(*[F.max(c).alias(c) for c in BAR_FIELDS])


def processed_series(stocks: DataFrame, indicators: DataFrame,
                     dates: DataFrame | None = None, fill_all: bool = False) -> DataFrame:
    """Per series and calendar date the smoothed, scaled fields, long by series.

    Stocks are forward-filled over their own export dates, indicators are
    not filled.  The calendar is the union of all their dates; each value
    becomes the mean of the non-NULL values at this and the previous
    calendar date, then ``(x - min) / (max - min)`` over the series' dates.
    Input frames: ``series, trade_date, open, high, low, close, volume``.
    The calendar number of each date (``date_idx``) and the calendar length
    (``n_dates``) ride along for the split and the frames.  ``dates``, when
    given, must be the union of the input dates, read more cheaply.  With
    ``fill_all`` every series is also forward-filled on the merged calendar
    (indicators included), so gaps longer than one row do not leave NULLs.
    """
    filled = fill.forward_fill(collapse_repeated_dates(stocks), BAR_FIELDS, by=["series"])
    days = filled.unionByName(indicators.select("series", "trade_date", *BAR_FIELDS))
    grid = calendar.align_series(days, BAR_FIELDS, key="series", keep_index=True, calendar=dates)
    if fill_all:
        grid = fill.forward_fill(grid, BAR_FIELDS, by=["series"])
    smooth = fill.trailing_mean(grid, BAR_FIELDS, by=["series"])
    return scale.minmax_scale(smooth, BAR_FIELDS, ["series"])


def smoothed_series(stocks: DataFrame, indicators: DataFrame) -> DataFrame:
    """The same panel before scaling: smoothed values in price units."""
    filled = fill.forward_fill(collapse_repeated_dates(stocks), BAR_FIELDS, by=["series"])
    days = filled.unionByName(indicators.select("series", "trade_date", *BAR_FIELDS))
    grid = calendar.align_series(days, BAR_FIELDS, key="series")
    return fill.trailing_mean(grid, BAR_FIELDS, by=["series"])


def panel_long(series_rows: DataFrame) -> DataFrame:
    """``(series, field, trade_date, value)`` rows with fields labelled Close..Volume."""
    stack = ", ".join(f"'{label}', `{col}`" for col, label in FIELD_LABELS.items())
    return series_rows.selectExpr("series", "trade_date",
                                  f"stack({len(FIELD_LABELS)}, {stack}) as (field, value)") \
        .select("series", "field", "trade_date", "value")


def panel_wide(series_rows: DataFrame, series_order: Sequence[str]) -> DataFrame:
    """Pivot to one row per date with ``<series>_<Field>`` columns in table order.

    Calendar columns (``date_idx``, ``n_dates``) present in the input are kept.
    """
    keys = ["trade_date"] + [c for c in ("date_idx", "n_dates") if c in series_rows.columns]
    aggs = [F.first(col, ignorenulls=True).alias(label) for col, label in FIELD_LABELS.items()]
    wide = series_rows.groupBy(*keys).pivot("series", list(series_order)).agg(*aggs)
    return wide.select(*keys, *panel_columns(series_order))


def feature_vectors(panel: DataFrame, series_order: Sequence[str], targets: Sequence[str],
                    label: bool = False, complete_only: bool = True) -> DataFrame:
    """Per target and date, the target's features packed into one array in table order.

    With ``complete_only`` dates with any NULL feature are left out, since
    their vector is invalid.  With ``label`` the target's value rides along.
    """
    per_target = F.explode(F.array(*[
        F.struct(
            F.lit(t).alias("target"),
            F.array(*[F.col(c) for c in feature_columns(series_order, t)]).alias("features"),
            F.col(t).alias("label"),
        ) for t in targets
    ])).alias("_t")
    rows = panel.select("trade_date", per_target).select("_t.target", "trade_date", "_t.features",
                                                          "_t.label")
    if complete_only:
        rows = rows.where(F.forall("features", lambda x: x.isNotNull()))
    cols = ["target", "trade_date", "features"] + (["label"] if label else [])
    return rows.select(*cols)


def expand_vectors(vectors: DataFrame, series_order: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """Unpack vectors to ``(target, trade_date, ordinal, feature, value, label)`` rows."""
    names = F.create_map(*[x for t in targets for x in
                           (F.lit(t), F.array(*[F.lit(c) for c in feature_columns(series_order, t)]))])
    return vectors.select("target", "trade_date", "label",
                          F.posexplode("features").alias("_pos", "value")).select(
        "target", "trade_date",
        (F.col("_pos") + 1).cast("int").alias("ordinal"),
        F.element_at(F.element_at(names, F.col("target")), F.col("_pos") + 1).alias("feature"),
        "value", "label")


def prefix_columns(df: DataFrame, prefix: str, keys: Sequence[str] = ("trade_date",),
                   drop: Sequence[str] = ("ticker",)) -> DataFrame:
    """Rename every value column to ``<prefix>_<name>`` in one projection; keys stay,
    ``drop`` columns go."""
    return df.select(*keys, *[F.col(c).alias(f"{prefix}_{c}") for c in df.columns
                              if c not in keys and c not in drop])


def merge_panels(left: DataFrame, right: DataFrame, on: Sequence[str] = ("trade_date",)) -> DataFrame:
    """Full outer join of two wide panels with one merged key column."""
    return left.join(right, list(on), "full")


def to_ml_vectors(vectors: DataFrame, col: str = "features") -> DataFrame:
    """Feature arrays as MLlib vectors, for handing the panel to ``pyspark.ml``."""
    from pyspark.ml.functions import array_to_vector
    return vectors.withColumn(col, array_to_vector(col))
