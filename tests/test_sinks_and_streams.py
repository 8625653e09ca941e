"""Writers round-trip, reruns leave no stale rows, and streams resume from their checkpoints."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import data_dir

from barline.operators.current import current_bars
from barline.plans import bars as bar_jobs
from barline.plans import compare
from barline.schemas import DAILY_BARS
from barline.sources import bars as bar_source
from barline.sources import csv as csv_source
from barline.sources import forecasts as fc
from barline.streaming import bars as stream_bars
from barline.tables import load_table


def rows(df):
    """Collected rows as comparable tuples; NaN compares equal to NaN here."""
    def norm(v):
        return "nan" if isinstance(v, float) and v != v else v
    out = [tuple(norm(v) for v in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_land_bar_files_rerun_is_stable(spark, scratch_dir):
    landed = load_table(spark, data_dir("sf0.001"), "daily_bars")
    store = os.path.join(scratch_dir, "landed")
    first = rows(bar_source.land_bar_files(spark, landed, store))
    second = rows(bar_source.land_bar_files(spark, landed, store))
    assert first == second and len(first) > 0


def test_an_older_delivery_arriving_late_changes_nothing(spark, scratch_dir):
    landed = load_table(spark, data_dir("sf0.001"), "daily_bars").where("source_file like '%.csv'")
    again = landed.groupBy("source_file").agg(F.min("load_id").alias("a"), F.max("load_id").alias("b")).where("a < b")
    file, first, last = again.orderBy("source_file").first()
    store = os.path.join(scratch_dir, "landed")
    newer = landed.where((F.col("source_file") == file) & (F.col("load_id") == last))
    older = landed.where((F.col("source_file") == file) & (F.col("load_id") == first)) \
        .withColumn("loaded_at", F.lit("2000-01-01").cast("timestamp"))
    expected = rows(bar_source.land_bar_files(spark, newer, store))
    assert rows(bar_source.land_bar_files(spark, older, store)) == expected
    assert {r.load_id for r in bar_source.read_bar_store(spark, store).collect()} == {last}


def test_a_rerun_with_fewer_targets_leaves_no_stale_forecast(spark, scratch_dir):
    run = spark.sql("SELECT 'VAR' AS method, target, date'2024-01-02' AS trade_date, 1.5D AS prediction "
                    "FROM VALUES ('A_Close'), ('B_Close') AS t(target)")
    path = os.path.join(scratch_dir, "run")
    assert fc.store_run(spark, run, path).count() == 2
    assert [r.target for r in fc.store_run(spark, run.where("target = 'B_Close'"), path).collect()] == ["B_Close"]
    assert fc.store_run(spark, run.where("false"), path).count() == 0


def test_csv_round_trip_is_exact(spark, scratch_dir):
    cur = current_bars(load_table(spark, data_dir("odd"), "daily_bars")) \
        .select("series_id", "trade_date", "open", "high", "low", "close", "volume")
    path = os.path.join(scratch_dir, "csv")
    csv_source.round_trip_csv(spark, cur, path, DAILY_BARS)
    back = csv_source.round_trip_csv(spark, cur, path, DAILY_BARS)
    assert back.count() == cur.count()
    assert back.exceptAll(cur).count() == 0 and cur.exceptAll(back).count() == 0


def test_dynamic_overwrite_keeps_other_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "by_key")
    a = spark.createDataFrame([("VAR", "A_Close", 1), ("LSTM", "A_Close", 2)], "method string, target string, v int")
    fc.write_by_key(a, path)
    fc.write_by_key(spark.createDataFrame([("VAR", "A_Close", 3)], a.schema), path)
    out = {(r.method, r.v) for r in spark.read.parquet(path).collect()}
    assert out == {("VAR", 3), ("LSTM", 2)}


def test_unknown_action_is_an_error(spark):
    with pytest.raises(ValueError, match="known actions"):
        compare.dispatch_action(spark, data_dir("sf0.001"), "train-everything")


def _split_source(spark, scratch_dir, parts):
    """Copy the small bar table into ``parts`` files, shuffled, as a landing folder would hold."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "daily_bars.parquet"))
    n = table.num_rows
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    return folder, chunks


def test_bar_stream_restarts_to_the_batch_result(spark, scratch_dir):
    folder, chunks = _split_source(spark, scratch_dir, 3)
    home = os.path.join(scratch_dir, "stream")
    pq.write_table(chunks[2], os.path.join(folder, "daily_bars-0.parquet"))
    pq.write_table(chunks[0], os.path.join(folder, "daily_bars-1.parquet"))
    stream_bars.stream_current_bars(spark, folder, home)
    pq.write_table(chunks[1], os.path.join(folder, "daily_bars-2.parquet"))
    resumed = stream_bars.stream_current_bars(spark, folder, home)
    again = stream_bars.stream_current_bars(spark, folder, home)
    batch = current_bars(spark.read.schema(DAILY_BARS).parquet(folder))
    assert rows(resumed) == rows(batch.select(*resumed.columns)) == rows(again)


def test_current_bar_job_writes_table(spark):
    out = bar_jobs.clean_bar_history(spark, data_dir("sf0.001"))
    assert out.count() == out.select("series_id", "trade_date").distinct().count()


def test_store_is_shared_between_applications(spark):
    from barline.session import STORE_CONF, store_root
    kept = spark.conf.get(STORE_CONF)
    spark.conf.unset(STORE_CONF)
    try:
        own = spark.sparkContext.getCheckpointDir().rstrip("/")
        assert store_root(spark) == os.path.dirname(own) + "/barline-store"
    finally:
        spark.conf.set(STORE_CONF, kept)
