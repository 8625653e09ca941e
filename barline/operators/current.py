"""Current bars: one bar per series and trade date, the latest delivery winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.sources.bars import with_nan_as_null

CURRENT_COLUMNS = ["series_id", "trade_date", "ticker", "open", "high", "low", "close",
                   "volume", "load_id", "loaded_at"]

# Preference order among rows of one series and date: latest delivery time,
# then larger load id, then larger close (NULL ranks lowest).  The remaining
# columns only break exact ties so that the winner never depends on row order.
PREFERENCE = ["loaded_at", "load_id", "close", "open", "high", "low", "volume", "ticker"]


def current_bars(bars: DataFrame) -> DataFrame:
    """Merge landed deliveries into one current bar per ``(series_id, trade_date)``.

    Rows without a trade date are header lines and never enter.  The winning
    row is taken whole, never mixed across rows.  The aggregate is partial on
    the map side, so the heavy re-delivery of the same history collapses before
    the shuffle, and the key includes the date so one busy series spreads over
    many tasks.  Applying the rule to its own output returns it unchanged.
    """
    rows = with_nan_as_null(bars.where(F.col("trade_date").isNotNull() & F.col("series_id").isNotNull()))
    best = rows.groupBy("series_id", "trade_date").agg(
        F.max(F.struct(*PREFERENCE)).alias("w"))
    return best.select("series_id", "trade_date",
                       *[F.col(f"w.{c}").alias(c) for c in CURRENT_COLUMNS[2:]])


def merge_into_current(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert new deliveries into an existing current-bar table.

    Because the rule only keeps the preferred row per key, merging is the same
    rule over the union of the table and the new rows.
    """
    cols = ["series_id", "ticker", "trade_date", "open", "high", "low", "close", "volume",
            "load_id", "loaded_at"]
    return current_bars(current.select(*cols).unionByName(deliveries.select(*cols)))
