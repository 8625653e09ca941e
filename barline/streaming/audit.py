"""Auditing deliveries as landed bar rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.schemas import DAILY_BARS
from barline.streaming.common import read_or_empty, run_available, stream_home, table_stream

PARTIAL_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("header_rows", T.LongType()),
    T.StructField("null_close", T.LongType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
    T.StructField("batch", T.LongType()),
])
SERIES_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("batch", T.LongType()),
])


def record_batch(batch: DataFrame, home: str, epoch_id: int) -> None:
    """Store one batch's per-delivery partial counts and its (delivery, series) pairs.

    Each batch owns one partition of each table, overwritten if the batch is
    replayed after a restart, so nothing is counted twice.
    """
    missing_close = F.col("close").isNull() | F.isnan("close")
    partial = batch.groupBy("load_id").agg(
        F.min("source_file").alias("source_file"),
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("trade_date").isNull()).alias("header_rows"),
        F.count_if(missing_close).alias("null_close"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    ).withColumn("batch", F.lit(int(epoch_id)))
    pairs = batch.where(F.col("series_id").isNotNull()).select("load_id", "series_id").distinct() \
        .withColumn("batch", F.lit(int(epoch_id)))
    for df, name in ((partial, "partials"), (pairs, "series")):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch").parquet(f"{home}/{name}")


def audit_table(spark: SparkSession, home: str) -> DataFrame:
    """Combine the stored partials into one row per delivery."""
    partials = read_or_empty(spark, f"{home}/partials", PARTIAL_SCHEMA)
    series = read_or_empty(spark, f"{home}/series", SERIES_SCHEMA) \
        .groupBy("load_id").agg(F.count_distinct("series_id").alias("series"))
    totals = partials.groupBy("load_id").agg(
        F.min("source_file").alias("source_file"),
        F.max("loaded_at").alias("loaded_at"),
        F.sum("rows").alias("rows"),
        F.sum("header_rows").alias("header_rows"),
        F.sum("null_close").alias("null_close"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return totals.join(series, "load_id", "left").select(
        "load_id", "source_file", "loaded_at", "rows", "header_rows", "null_close",
        F.coalesce("series", F.lit(0)).cast("long").alias("series"), "first_date", "last_date")


def stream_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit each delivery as landed bars stream in: counts, header lines, missing
    closes, series and date range; restarts resume without double counting."""
    home = stream_home(spark, "load_audit", root)
    stream = table_stream(spark, root, "daily_bars", DAILY_BARS)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: record_batch(df, home, epoch))
    run_available(writer, f"{home}/checkpoint")
    return audit_table(spark, home)
