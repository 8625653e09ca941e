"""The wide quote export: one row per date, ``<SYM>_<Field>`` text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.functions import nan_to_null, trim_space
from barline.schemas import CORE_STOCKS, WIDE_QUOTES


# A cast alone would also take Java's type suffixes, as in "12d".
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide export CSV with its declared all-text schema (no inference)."""
    return spark.read.schema(WIDE_QUOTES).option("header", True).csv(path)


def parse_number(c: Column) -> Column:
    """Text to double: white space ignored; empty, non-numeric or NaN text gives NULL."""
    text = trim_space(c)
    return F.when(text.rlike(NUMBER), nan_to_null(text.try_cast("double")))


def _date_of(date_col: str) -> tuple[Column, Column]:
    d = trim_space(F.col(date_col))
    valid = d.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(d, "yyyy-MM-dd").isNotNull()
    return valid, F.try_to_date(d, "yyyy-MM-dd")


def wide_dates(wide: DataFrame, date_col: str = "Date") -> DataFrame:
    """The export's valid dates (``trade_date``), header lines left out."""
    valid, day = _date_of(date_col)
    return wide.where(valid).select(day.alias("trade_date"))


def wide_to_bars(wide: DataFrame, symbols: Sequence[str] = CORE_STOCKS,
                 date_col: str = "Date") -> DataFrame:
    """Long daily bars ``(symbol, trade_date, open, high, low, close, volume)``.

    Rows whose date is missing or not a ``yyyy-MM-dd`` date are header lines
    (the export repeats the symbol under each column) and are dropped; no
    other row is.  Every remaining row gives one row per symbol, even when all
    its values are missing.  Volume stays a double.
    """
    valid, day = _date_of(date_col)
    dated = wide.where(valid).withColumn("_date", day)
    per_symbol = F.explode(F.array(*[
        F.struct(
            F.lit(s).alias("symbol"),
            parse_number(F.col(f"{s}_Open")).alias("open"),
            parse_number(F.col(f"{s}_High")).alias("high"),
            parse_number(F.col(f"{s}_Low")).alias("low"),
            parse_number(F.col(f"{s}_Close")).alias("close"),
            parse_number(F.col(f"{s}_Volume")).alias("volume"),
        ) for s in symbols
    ])).alias("_b")
    return dated.select("_date", per_symbol).select(
        "_b.symbol", F.col("_date").alias("trade_date"),
        "_b.open", "_b.high", "_b.low", "_b.close", "_b.volume")
