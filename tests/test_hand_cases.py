"""Small hand-built inputs with known answers for each operator."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.operators import calendar, fill, frames, profile, scale, split
from barline.operators.current import current_bars, merge_into_current
from barline.schemas import DAILY_BARS
from barline.sources import metrics as metric_parts
from barline.sources.forecasts import availability
from barline.sources.wide import wide_to_bars

D0 = dt.date(2024, 1, 1)


def days(n):
    return [D0 + dt.timedelta(days=i) for i in range(n)]


def series(spark, values, name="v"):
    rows = [(1, d, v) for d, v in zip(days(len(values)), values)]
    return spark.createDataFrame(rows, f"series_id long, trade_date date, {name} double")


def column(df, name, order="trade_date"):
    return [r[name] for r in df.orderBy(order).collect()]


GAPPY = [None, 10.0, 20.0, None, None, 50.0, 70.0]


def test_forward_fill(spark):
    out = fill.forward_fill(series(spark, GAPPY), ["v"])
    assert column(out, "v") == [None, 10, 20, 20, 20, 50, 70]
    again = fill.forward_fill(out, ["v"])
    assert column(again, "v") == column(out, "v")


def test_two_row_mean(spark):
    out = fill.trailing_mean(series(spark, GAPPY), ["v"])
    assert column(out, "v") == [None, 10, 15, 20, None, 50, 60]


def test_minmax_scale(spark):
    a = series(spark, [2.0, 4.0, None, 10.0])
    assert column(scale.minmax_scale(a, ["v"]), "v") == [0.0, 0.25, None, 1.0]
    b = series(spark, [3.0, 3.0])
    assert column(scale.minmax_scale(b, ["v"]), "v") == [None, None]


def test_train_bounds_do_not_see_test_rows(spark):
    df = split.time_split(series(spark, [1.0, 2.0, 3.0, 4.0, 100.0]), ["series_id"])
    out = scale.minmax_scale(df, ["v"], train_mask=F.col("split") == "train")
    assert column(out, "v") == [0.0, 1 / 3, 2 / 3, 1.0, 33.0]


def test_quartiles_interpolate(spark):
    df = series(spark, [4.0, 1.0, 3.0, 2.0])
    row = profile.describe(profile.to_long(df, ["v"], ["series_id"]), ["series_id", "field"]).first()
    assert (row.q1, row.median, row.q3) == (1.75, 2.5, 3.25)
    assert row["count"] == 4 and row["nulls"] == 0


def test_group_quartiles_equal_the_exact_percentiles(spark):
    groups = {1: [None, None], 2: [0.1], 3: [0.1, None, 0.1, 0.7], 4: [float("inf"), 1.0, float("inf"), -3.0], None: [5.0, 2.0, 2.0],
              5: [i * i % 17 / 7 for i in range(90)]}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "series_id long, value double").repartition(5)
    found = profile.describe(df, ["series_id"])
    want = df.groupBy("series_id").agg(F.percentile("value", [0.25, 0.5, 0.75]).alias("q"))
    assert {r.series_id: None if r.q1 is None else [r.q1, r.median, r.q3] for r in found.collect()} == {r.series_id: r.q for r in want.collect()}
    # Tasks exchange the values alone, without a count for each.
    assert "percentile" not in found._jdf.queryExecution().executedPlan().toString()


def test_holdout_is_except_distinct(spark):
    rows = spark.createDataFrame([(1,), (2,), (2,), (None,)], "v long")
    train = spark.createDataFrame([(1,), (None,)], "v long")
    assert [r.v for r in split.holdout(rows, train).collect()] == [2]


def test_align_two_series(spark):
    bars = spark.createDataFrame([(1, D0, 1.0), (1, D0 + dt.timedelta(1), 2.0),
                                  (2, D0 + dt.timedelta(1), 3.0), (2, D0 + dt.timedelta(2), 4.0)],
                                 "series_id long, trade_date date, v double")
    grid = {(r.series_id, r.trade_date): r.v for r in calendar.align_series(bars, ["v"]).collect()}
    assert len(grid) == 6
    assert grid[(1, D0 + dt.timedelta(2))] is None and grid[(2, D0)] is None
    assert grid[(2, D0 + dt.timedelta(2))] == 4.0


def test_time_split_ignores_row_order(spark):
    ds = days(7)
    shuffled = [ds[i] for i in (3, 0, 6, 2, 5, 1, 4)]
    df = spark.createDataFrame([(1, d) for d in shuffled], "series_id long, trade_date date")
    out = split.time_split(df.repartition(3), ["series_id"])
    labels = column(out, "split")
    assert labels == ["train"] * 5 + ["test"] * 2


def test_resample_fills_weekend(spark):
    friday = dt.date(2024, 1, 5)
    df = spark.createDataFrame([(1, friday, 10.0), (1, friday + dt.timedelta(3), 13.0)],
                               "series_id long, trade_date date, close double")
    out = calendar.resample_daily(df).orderBy("day").collect()
    assert [r.close for r in out] == [10, 10, 10, 13]
    assert [r.observed for r in out] == [True, False, False, True]


def test_future_dates_cover_weekends(spark):
    friday = dt.date(2024, 1, 5)
    last = spark.createDataFrame([(1, friday, 5)], "series_id long, last_train_date date, n_test int")
    out = [r.forecast_date for r in calendar.future_dates(last).orderBy("step").collect()]
    assert out == [friday + dt.timedelta(i) for i in range(1, 6)]
    assert out[0].weekday() == 5 and out[-1].weekday() == 2


def test_frames_hand_case(spark):
    rows = spark.createDataFrame([(i, [float(i + 1)], float(10 * (i + 1))) for i in range(4)],
                                 "date_idx long, vec array<double>, y double")
    out = frames.block_frames(rows, "vec", length=2).orderBy("date_idx").collect()
    assert [(r.frame, r.y) for r in out] == [([[1.0], [2.0]], 30.0), ([[2.0], [3.0]], 40.0)]


def test_frames_cross_blocks(spark):
    n, length = 700, 60
    rows = spark.createDataFrame([(i, [float(i)]) for i in range(n)], "date_idx long, vec array<double>")
    out = frames.block_frames(rows, "vec", length=length, block=256).collect()
    assert len(out) == n - length
    for r in out:
        assert [v[0] for v in r.frame] == [float(j) for j in range(r.date_idx - length, r.date_idx)]


def test_frames_need_more_rows_than_length(spark):
    rows = spark.createDataFrame([(i, [1.0]) for i in range(60)], "date_idx long, vec array<double>")
    assert frames.block_frames(rows, "vec", length=60).count() == 0


def _bar(series_id, day, close, load_id, loaded_at, open_=1.0, ticker="T"):
    return (series_id, ticker, day, open_, 2.0, 0.5, close, 100, "f.csv", load_id, loaded_at)


def test_current_bar_rule(spark):
    t1, t2 = dt.datetime(2024, 1, 2, 10), dt.datetime(2024, 1, 3, 10)
    rows = [
        _bar(1, D0, 10.0, 5, t1),
        _bar(1, D0, 11.0, 4, t2),               # later delivery wins
        _bar(2, D0, 20.0, 7, t1),
        _bar(2, D0, float("nan"), 7, t1),       # NaN reads as NULL and ranks last
        _bar(3, D0, None, 9, t1, open_=3.0),
        _bar(3, D0, None, 9, t1, open_=3.0),    # an identical repeat collapses
        _bar(4, None, 1.0, 1, t1, ticker="Ticker"),  # a header line read as data
    ]
    df = spark.createDataFrame(rows, DAILY_BARS)
    cur = {r.series_id: r for r in current_bars(df).collect()}
    assert set(cur) == {1, 2, 3}
    assert cur[1].close == 11.0 and cur[1].load_id == 4
    assert cur[2].close == 20.0
    assert cur[3].close is None and cur[3].open == 3.0
    again = current_bars(current_bars(df).select(*DAILY_BARS.fieldNames()[:8], F.lit("x").alias("source_file"),
                                                 "load_id", "loaded_at"))
    assert sorted(again.collect()) == sorted(current_bars(df).collect())


def test_current_bars_do_not_depend_on_batching(spark):
    t = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=i) for i in range(6)]
    rows = [_bar(1, D0 + dt.timedelta(i % 3), float(i), i, t[i]) for i in range(6)]
    df = spark.createDataFrame(rows, DAILY_BARS)
    whole = sorted(current_bars(df).collect())
    first = current_bars(spark.createDataFrame(rows[3:], DAILY_BARS))
    merged = merge_into_current(first, spark.createDataFrame(rows[:3], DAILY_BARS))
    assert sorted(merged.collect()) == whole


def test_wide_export_drops_header_line(spark):
    schema = T.StructType([T.StructField("Date", T.StringType())] +
                          [T.StructField(f"K_{f}", T.StringType()) for f in ("Close", "High", "Low", "Open", "Volume")])
    with_header = spark.createDataFrame([(None, "K", "K", "K", "K", "K"),
                                         ("2020-01-02", "1.5", " 2 ", "", "abc", "10.0")], schema)
    without = with_header.where("Date is not null")
    for df in (with_header, without):
        out = wide_to_bars(df, ["K"]).collect()
        assert len(out) == 1
        r = out[0]
        assert (r.symbol, r.trade_date, r.close, r.high, r.low, r.open, r.volume) == \
            ("K", dt.date(2020, 1, 2), 1.5, 2.0, None, None, 10.0)


def test_availability_reports_missing(spark):
    requested = spark.createDataFrame([("VAR", 1, "A_Close"), ("VAR", 2, "B_Close")],
                                      "method string, series_id long, target string")
    stored = spark.createDataFrame([("VAR", 1), ("VAR", 1), ("NORMAL", 2)], "method string, series_id long")
    out = {r.series_id: (r.status, r.rows) for r in availability(requested, stored).collect()}
    assert out == {1: ("found", 2), 2: ("missing", 0)}


def test_metric_parts_union_keeps_repeats_and_empty_fails(spark):
    schema = "part_file string, method string, stock string, mse double, rmse double, mae double, r2 double"
    run = spark.createDataFrame([(f"p{i % 2}", "VAR", f"S{i}_Close", 1.0, 1.0, 1.0, 0.5) for i in range(27)], schema)
    assert metric_parts.merge_parts([run, run]).count() == 54
    with pytest.raises(metric_parts.NoMetricRows):
        metric_parts.require_rows(run.limit(0))


def test_series_files_and_part_files(spark, scratch_dir):
    import os
    from barline.sources.files import read_metric_parts, read_series_files
    folder = os.path.join(scratch_dir, "series")
    os.makedirs(folder)
    with open(os.path.join(folder, "AUM.csv"), "w") as fh:
        fh.write("Date,Ticker,Close,High,Low,Open,Volume\n,AUM=F,,,,,\n2024-01-02,AUM=F,10.5,11,10,10.2,5\n")
    with open(os.path.join(folder, "CRD.csv"), "w") as fh:
        fh.write("Date,Ticker,Close,High,Low,Open,Volume\n2024-01-02,CRD=F,70,71,69,70.5,7\n")
    got = {r.series: r.close for r in read_series_files(spark, folder).collect()}
    assert got == {"AUM": 10.5, "CRD": 70.0}
    assert read_series_files(spark, folder, ["CRD"]).count() == 1
    parts = os.path.join(scratch_dir, "metrics")
    os.makedirs(parts)
    for run in ("a", "b"):
        with open(os.path.join(parts, f"part-0000-{run}.csv"), "w") as fh:
            fh.write("Method,Stock,MSE,RMSE,MAE,R2\n" + "".join(f"VAR,S{i}_Close,1,1,1,0.5\n" for i in range(27)))
    assert read_metric_parts(spark, parts).count() == 54
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    with pytest.raises(metric_parts.NoMetricRows):
        read_metric_parts(spark, empty)


def test_prefix_and_merge_panels(spark):
    from barline.operators.panel import merge_panels, prefix_columns
    a = spark.createDataFrame([(D0, "X", 1.0)], "trade_date date, ticker string, close double")
    b = spark.createDataFrame([(D0 + dt.timedelta(1), 2.0)], "trade_date date, close double")
    merged = merge_panels(prefix_columns(a, "A"), prefix_columns(b, "B"))
    assert merged.columns == ["trade_date", "A_close", "B_close"] and merged.count() == 2


def test_only_numbers_are_read_from_number_text(spark):
    from barline.sources.wide import parse_number
    texts = ["12d", "1f", " 1.5 ", "-.5e2", "7.", "NaN", "Infinity", "", "1 2", "ARVX", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string") \
        .select("i", parse_number(F.col("t")).alias("x")).orderBy("i").collect()
    assert [r.x for r in rows] == [None, None, 1.5, -50.0, 7.0, *[None] * 6]
