"""Metric part files written by earlier evaluations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ["part_file", "method", "stock", "mse", "rmse", "mae", "r2"]
# Chart label of each metric column, in chart order.
METRIC_LABELS = [("MSE", "mse"), ("RMSE", "rmse"), ("MAE", "mae"), ("R2", "r2")]


class NoMetricRows(ValueError):
    """Raised when a merge of metric part files finds no rows at all."""


def merge_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` of part files by column name; repeats stay.

    Parts written by older layouts may lack a column; it comes back NULL.
    """
    if not parts:
        raise NoMetricRows("no metric part files to merge")
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    return merged.select(*METRIC_COLUMNS)


def require_rows(df: DataFrame) -> DataFrame:
    """Fail when ``df`` is empty; a dashboard with no metrics is an error, not a chart."""
    if df.isEmpty():
        raise NoMetricRows("no metric rows found")
    return df


def metric_series(metrics: DataFrame) -> DataFrame:
    """Unpivot each metric row into four ``(metric, value)`` rows for the charts."""
    stack = ", ".join(f"'{label}', `{col}`" for label, col in METRIC_LABELS)
    return metrics.selectExpr("part_file", "method", "stock",
                              f"stack({len(METRIC_LABELS)}, {stack}) as (metric, value)")


def methods_present(metrics: DataFrame) -> DataFrame:
    """Distinct method labels exactly as stored, with their row counts."""
    return metrics.groupBy("method").agg(F.count(F.lit(1)).alias("rows"))
