"""Stored forecasts: a table partitioned by method and target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.functions import clean_method
from barline.schemas import LANDED_FORECASTS

STORED_COLUMNS = ["method", "target", "run_id", "series_id", "forecast_date", "prediction",
                  "written_at"]


def write_by_key(df: DataFrame, path: str, keys: Sequence[str] = ("method", "target")) -> None:
    """Write one partition per key combination, replacing only the partitions present.

    Dynamic partition overwrite leaves partitions absent from ``df`` untouched,
    so rewriting one method's forecasts cannot erase another's.  The
    ``rebalance`` hint clusters rows by the keys for few files per partition,
    while adaptive execution still splits a key that holds most of the rows.
    """
    (df.hint("rebalance", *keys).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*keys).parquet(path))


def read_stored_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Stored forecasts with declared types; partition values stay text."""
    fields = {f.name: f for f in LANDED_FORECASTS.fields}
    schema = T.StructType([fields[c] for c in STORED_COLUMNS[2:]] +
                          [fields["method"], fields["target"]])
    return spark.read.schema(schema).parquet(path).select(*STORED_COLUMNS)


def store_forecasts(spark: SparkSession, forecasts: DataFrame, path: str) -> DataFrame:
    """Store landed forecasts by cleaned method and target; return them read back."""
    rows = forecasts.withColumn("method", clean_method("method")).select(*STORED_COLUMNS)
    write_by_key(rows, path)
    return read_stored_forecasts(spark, path)


RUN_SCHEMA = T.StructType([
    T.StructField("trade_date", T.DateType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("method", T.StringType()),
    T.StructField("target", T.StringType()),
])


def store_run(spark: SparkSession, preds: DataFrame, path: str) -> DataFrame:
    """Write a forecast run ``(method, target, trade_date, prediction)`` by method and
    target and return it read back; an empty run reads back as no rows.

    The run replaces all that ``path`` held, so a target that an earlier run
    forecast and this one does not is gone."""
    (preds.select("method", "target", "trade_date", "prediction").hint("rebalance", "method", "target")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("method", "target").parquet(path))
    return spark.read.schema(RUN_SCHEMA).parquet(path).select("method", "target", "trade_date",
                                                              "prediction")


def availability(requested: DataFrame, stored: DataFrame,
                 keys: Sequence[str] = ("method", "series_id")) -> DataFrame:
    """Per requested pair: 'found' with the stored row count, or 'missing' with 0.

    Stored pairs outside the request are ignored.  The stored side is reduced
    to one count per key before the join, so only small tables meet.
    """
    counts = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    joined = requested.join(counts, list(keys), "left")
    return joined.select(
        *requested.columns,
        F.when(F.col("_n").isNull(), "missing").otherwise("found").alias("status"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("rows"),
    )
