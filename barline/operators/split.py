"""Time-ordered train/test splits and their sizes."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barline.operators.ranks import numbered


def train_size(n: Column, fraction: float = 0.8) -> Column:
    """``floor(fraction * n)`` computed exactly in integers (0.8 is taken as 4/5)."""
    r = Fraction(str(fraction)).limit_denominator(10**6)
    return ((n.cast("long") * r.numerator) / r.denominator).cast("long") if r.denominator != 1 \
        else n.cast("long") * r.numerator


def split_sizes(df: DataFrame, by: Sequence[str] = ("series_id",), fraction: float = 0.8) -> DataFrame:
    """Per group: ``n`` rows, ``n_train = floor(fraction n)`` and ``n_test = n - n_train``."""
    counted = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("n_train", train_size(F.col("n"), fraction)) \
        .withColumn("n_test", F.col("n") - F.col("n_train"))


def time_split(df: DataFrame, by: Sequence[str] = ("series_id",), order: str = "trade_date",
               fraction: float = 0.8, label: str = "split") -> DataFrame:
    """Label each group's earliest ``floor(fraction n)`` rows 'train', the rest 'test'.

    Rows are ordered by ``order`` (unique within a group), never by their
    position in the input, so the labels do not depend on row order or on
    partitioning.  Without ``by`` the whole table is split, its rows numbered in
    ranges, so that no task holds them all.
    """
    if not by:
        placed = numbered(df, [order], "_place")
        return placed.withColumn(label, F.when(F.col("_place") < train_size(F.lit(placed.count()), fraction), "train")
                                 .otherwise("test")).drop("_place")
    w = Window.partitionBy(*by)
    rn = F.row_number().over(w.orderBy(order))
    n = F.count(F.lit(1)).over(w)
    return df.withColumn(label, F.when(rn <= train_size(n, fraction), "train").otherwise("test"))


def date_cutoff_split(dated: DataFrame, index_col: str = "date_idx", size_col: str = "n_dates",
                      fraction: float = 0.8, label: str = "split") -> DataFrame:
    """Split by a calendar shared by all series: dates numbered below
    ``floor(fraction D)`` train, the rest test."""
    return dated.withColumn(
        label, F.when(F.col(index_col) < train_size(F.col(size_col), fraction), "train").otherwise("test"))


def holdout(rows: DataFrame, train: DataFrame) -> DataFrame:
    """``EXCEPT DISTINCT`` on whole rows: distinct rows of ``rows`` equal to no
    row of ``train`` (NULL equals NULL)."""
    return rows.subtract(train.select(*rows.columns))
