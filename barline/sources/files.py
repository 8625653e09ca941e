"""Folders of delivered CSV files: one file per series, metric part files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.sources.metrics import METRIC_COLUMNS, NoMetricRows

# Columns of one per-series vendor file, in file order.
SERIES_FILE_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("Ticker", T.StringType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("Volume", T.DoubleType()),
])

METRIC_FILE_SCHEMA = T.StructType([
    T.StructField("Method", T.StringType()),
    T.StructField("Stock", T.StringType()),
    T.StructField("MSE", T.DoubleType()),
    T.StructField("RMSE", T.DoubleType()),
    T.StructField("MAE", T.DoubleType()),
    T.StructField("R2", T.DoubleType()),
])


def read_series_files(spark: SparkSession, folder: str, names: Sequence[str] | None = None,
                      schema: T.StructType = SERIES_FILE_SCHEMA) -> DataFrame:
    """One scan over ``<name>.csv`` files of a folder; each row's series is its file's name.

    With ``names`` only those files are read.  Rows without a date (a second
    header line) are dropped.  Output: ``series, trade_date, open, high, low,
    close, volume``.
    """
    paths = [f"{folder.rstrip('/')}/{n}.csv" for n in names] if names else [folder]
    reader = spark.read.schema(schema).option("header", True)
    if not names:
        reader = reader.option("pathGlobFilter", "*.csv")
    raw = reader.csv(paths)
    series = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1)
    return raw.where(F.col("Date").isNotNull()).select(
        series.alias("series"), F.col("Date").alias("trade_date"),
        F.col("Open").alias("open"), F.col("High").alias("high"), F.col("Low").alias("low"),
        F.col("Close").alias("close"), F.col("Volume").alias("volume"))


def read_metric_parts(spark: SparkSession, folder: str, glob: str = "part-*.csv") -> DataFrame:
    """Union of all metric part files of a folder, by column name, repeats kept.

    Each row keeps the name of its part file.  A folder without part files
    (or with only empty ones) is an error.
    """
    try:
        parts = spark.read.schema(METRIC_FILE_SCHEMA).option("header", True) \
            .option("pathGlobFilter", glob).csv(folder)
    except Exception as err:
        raise NoMetricRows(f"no metric part files in {folder}") from err
    out = parts.select(
        F.col("_metadata.file_name").alias("part_file"),
        F.col("Method").alias("method"), F.col("Stock").alias("stock"),
        F.col("MSE").alias("mse"), F.col("RMSE").alias("rmse"), F.col("MAE").alias("mae"),
        F.col("R2").alias("r2")).select(*METRIC_COLUMNS)
    if out.isEmpty():
        raise NoMetricRows(f"no metric rows in {folder}")
    return out
