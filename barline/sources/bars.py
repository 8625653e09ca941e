"""Landed vendor bar rows: validation, quarantine, the per-file bar store, indicator files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.functions import nan_to_null
from barline.operators.small import broadcast_if_small
from barline.schemas import DAILY_BARS, PRICE_FIELDS
from barline.sources.landing import land_files, read_landed

BAR_COLUMNS = [f.name for f in DAILY_BARS.fields]


def with_nan_as_null(bars: DataFrame) -> DataFrame:
    """Price columns with NaN turned into NULL; every other column unchanged."""
    return bars.withColumns({c: nan_to_null(c) for c in PRICE_FIELDS})


def validate_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into valid rows and a quarantine.

    A row is valid when it names its series and its trade date; header lines
    read as data fail this.  Valid rows keep all columns, repeats included,
    with NaN prices read as NULL.  Quarantined rows keep the columns needed to
    trace them back to their delivery.
    """
    ok = F.col("series_id").isNotNull() & F.col("trade_date").isNotNull()
    valid = with_nan_as_null(bars.where(ok)).select(*BAR_COLUMNS)
    quarantine = bars.where(~ok).select(
        "source_file", "load_id", "loaded_at", "series_id", "ticker", "trade_date")
    return valid, quarantine


def newest_deliveries(bars: DataFrame, suffix: str = ".csv") -> DataFrame:
    """The newest delivery of every landed file name.

    A delivery is a ``load_id``; among the deliveries of one ``source_file``
    the newest has the latest ``max(loaded_at)``, ties going to the larger
    ``load_id``.  Only file names ending in ``suffix`` count.  The result has
    one row per file name, so it is as small as the list of files.
    """
    deliveries = (
        bars.where(F.col("source_file").endswith(suffix))
        .groupBy("source_file", "load_id")
        .agg(F.max("loaded_at").alias("delivered_at"))
    )
    return (
        deliveries.groupBy("source_file")
        .agg(F.max(F.struct("delivered_at", "load_id")).alias("newest"))
        .select("source_file", F.col("newest.load_id").alias("load_id"))
    )


def landed_rows(bars: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Every row of each file name's newest delivery, unchanged and with repeats.

    The table of newest deliveries has one row per file name; it is broadcast
    when its checked size allows, so a file holding most of the rows does not
    land in one join task.
    """
    newest = broadcast_if_small(newest_deliveries(bars, suffix), materialize=True)
    return bars.join(newest, ["source_file", "load_id"], "left_semi").select(*BAR_COLUMNS)


# How new a delivery of a file is: when it landed, then its number.
DELIVERY = T.StructType([T.StructField("loaded_at", T.TimestampType()), T.StructField("load_id", T.LongType())])


def land_bar_files(spark: SparkSession, bars: DataFrame, store: str,
                   suffix: str = ".csv") -> DataFrame:
    """Land delivered bar files in the bar store and return its rows.

    A file delivered again replaces its older copy and leaves the other files
    untouched.  A delivery no newer than the stored one of its file changes
    nothing, so writing the same input twice, or again after a failed attempt,
    leaves the same rows.
    """
    rows = landed_rows(bars, suffix).withColumn("file_name", F.col("source_file"))
    land_files(spark, rows, store, F.max(F.struct("loaded_at", "load_id")))
    return read_bar_store(spark, store)


def read_bar_store(spark: SparkSession, store: str) -> DataFrame:
    """The landed bar store read back with its declared schema and column order."""
    return read_landed(spark, store, DAILY_BARS, DELIVERY).select(*BAR_COLUMNS)


def indicator_rows(bars: DataFrame, prefix: str = "landing/indicators/") -> DataFrame:
    """Rows of the per-indicator files, named by the folder that holds each file.

    ``landing/indicators/BMX/2024-02-27_x.csv`` belongs to series ``BMX``.
    The ticker is dropped, volume becomes a double, NaN prices become NULL and
    rows without a trade date are left out.
    """
    segment = F.split(F.substring(F.col("source_file"), len(prefix) + 1, 1 << 20), "/", 2)
    picked = bars.where(F.col("source_file").startswith(prefix) & F.col("trade_date").isNotNull())
    return with_nan_as_null(picked).select(
        segment.getItem(0).alias("series"),
        "trade_date", "open", "high", "low", "close",
        F.col("volume").cast("double").alias("volume"),
        "source_file", "loaded_at",
    )

