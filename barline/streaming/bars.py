"""Keeping the current-bar table up to date from a stream of landed bar rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.operators.current import CURRENT_COLUMNS, current_bars
from barline.schemas import DAILY_BARS
from barline.streaming.common import (read_if_present, read_or_empty, replace_partitions,
                                      run_available, stream_home, table_stream, write_partitions)


def _current_schema(spark: SparkSession) -> T.StructType:
    """Columns of the current-bar table, partitioned by trade month."""
    fields = {f.name: f for f in DAILY_BARS.fields}
    return T.StructType([fields[c] for c in CURRENT_COLUMNS] + [T.StructField("month", T.StringType())])


def upsert_batch(spark: SparkSession, batch: DataFrame, table: str, quarantine: str,
                 staging: str, epoch_id: int) -> None:
    """Apply one batch of landed rows to the current-bar table.

    Header lines (no trade date) go to the quarantine, one partition per
    batch so a replayed batch replaces its own rows.  Valid rows are merged
    with the table's rows of the months they touch under the current-bar
    rule; only those months are rewritten.  The rule keeps the preferred row
    per key whatever the order of arrival, so late rows land correctly and a
    replayed batch changes nothing.
    """
    batch.where(F.col("trade_date").isNull()) \
        .select("source_file", "load_id", "loaded_at", "series_id", "ticker") \
        .withColumn("batch", F.lit(int(epoch_id))) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("batch").parquet(quarantine)
    valid = batch.where(F.col("trade_date").isNotNull() & F.col("series_id").isNotNull())
    landed = valid.select(*DAILY_BARS.fieldNames())
    table_rows = read_if_present(spark, table, _current_schema(spark))
    if table_rows is None:
        # First batch: nothing to merge with, so no staging is needed.
        merged = current_bars(landed).withColumn("month", F.date_format("trade_date", "yyyy-MM"))
        write_partitions(merged, table, ["month"])
        return
    months = valid.select(F.date_format("trade_date", "yyyy-MM").alias("month")).distinct().collect()  # twelve a year
    existing = table_rows.where(F.col("month").isin([r.month for r in months]))
    merged = current_bars(existing.drop("month").unionByName(landed, allowMissingColumns=True))
    replace_partitions(spark, merged.withColumn("month", F.date_format("trade_date", "yyyy-MM")),
                       table, ["month"], f"{staging}/batch-{int(epoch_id)}")


def stream_current_bars(spark: SparkSession, source_folder: str, home: str) -> DataFrame:
    """Run the upsert stream over the landed bar files until caught up; return the table."""
    table, quarantine = f"{home}/current_bars", f"{home}/quarantine"
    stream = table_stream(spark, source_folder, "daily_bars", DAILY_BARS)
    writer = stream.writeStream.foreachBatch(
        lambda df, epoch: upsert_batch(spark, df, table, quarantine, f"{home}/staging", epoch))
    run_available(writer, f"{home}/checkpoint")
    return read_or_empty(spark, table, _current_schema(spark)).select(*CURRENT_COLUMNS)


def stream_bar_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Read landed bars as a stream and keep the current-bar table up to date across restarts."""
    return stream_current_bars(spark, root, stream_home(spark, "bar_upsert", root))
