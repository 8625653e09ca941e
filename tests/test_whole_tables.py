"""Operators over tables and series too long for one task."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from frames import spark_frame
from pyspark.sql import functions as F

from barline.operators import fill, profile, ranks, split


@pytest.fixture(scope="module")
def ticks(spark):
    made = np.random.default_rng(9)
    rows = [(int(i), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=int(i)), None if made.random() < 0.7 else float(made.integers(0, 50)))
            for i in made.permutation(3000)]
    return spark.createDataFrame(rows, "tick int, at timestamp, price double").repartition(6)


def test_numbering_follows_the_order(spark, ticks):
    placed = ranks.numbered(ticks, [F.desc("at")])
    assert {(r.tick, r.place) for r in placed.collect()} == {(i, 2999 - i) for i in range(3000)}
    assert placed.groupBy(F.spark_partition_id()).count().count() > 1
    assert ranks.numbered(ticks.where("false"), ["at"]).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 7, 3000])
def test_description_of_a_whole_table(ticks, size):
    part = ticks.where(F.col("tick") < size)
    got = spark_frame(profile.describe(part, [], "price")).iloc[0]
    values = spark_frame(part.select("price")).price.astype(float)
    want = values.describe()
    assert got.n_rows == size and got["nulls"] == values.isna().sum() and got["count"] == want["count"]
    for name, other in (("mean", "mean"), ("stddev", "std"), ("min", "min"), ("q1", "25%"), ("median", "50%"), ("q3", "75%"), ("max", "max")):
        assert (pd.isna(got[name]) and pd.isna(want[other])) or np.isclose(got[name], want[other])


def test_split_of_a_whole_table(ticks):
    labels = {r.tick: r.split for r in split.time_split(ticks, [], "at").collect()}
    assert all(label == ("train" if tick < 2400 else "test") for tick, label in labels.items()) and len(labels) == 3000


def test_series_filled_in_blocks(ticks):
    series = ticks.withColumn("series_id", F.pmod("tick", F.lit(2))).withColumn("price", F.when(F.col("tick") > 100, F.col("price")))
    whole = fill.forward_fill(series, ["price"], order="at")
    blocks = fill.forward_fill(series, ["price"], order="at", block=F.date_trunc("hour", "at"))
    assert blocks.columns == series.columns
    assert sorted(map(str, blocks.collect())) == sorted(map(str, whole.collect()))


def test_missing_values_by_group(ticks):
    rows = ticks.select((F.col("tick") < 10).alias("early"), "tick", "price")
    got = {(r.early, r.column_name): r["nulls"] for r in profile.null_counts(rows, ["early"]).collect()}
    missing = spark_frame(rows).groupby("early").price.apply(lambda p: p.isna().sum())
    assert got == {(True, "tick"): 0, (False, "tick"): 0, (True, "price"): missing[True], (False, "price"): missing[False]}
