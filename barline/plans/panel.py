"""Jobs that build the processed panel of the core stocks and the six indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import frames, panel, split
from barline.plans.common import current, instruments, trade_dates
from barline.schemas import CORE_STOCKS, INDICATOR_IDS, INDICATOR_SYMBOLS
from barline.session import source_store
from barline.sources.wide import wide_dates, wide_to_bars
from barline.tables import is_complete, load_table, tables_version, write_bucketed

# Series of the panel, in column order: core stocks, then indicators.
PANEL_SERIES = CORE_STOCKS + INDICATOR_SYMBOLS
TARGETS = panel.stock_targets(CORE_STOCKS)
FRAME_LENGTH = 60


def read_wide_export(spark: SparkSession, root: str) -> DataFrame:
    """The wide export of the core stocks as long daily bars, header lines dropped."""
    return wide_to_bars(load_table(spark, root, "wide_quotes"))


def indicator_ids(spark: SparkSession) -> DataFrame:
    """Series ids of the indicators, sent to every task, so that landed rows are filtered where they are read."""
    return F.broadcast(spark.createDataFrame([(i,) for i in INDICATOR_IDS], "series_id long"))


def panel_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Stock bars from the export and indicator bars from current bars, named by symbol."""
    stocks = read_wide_export(spark, root).withColumnRenamed("symbol", "series")
    names = instruments(spark, root, "series_id", "symbol")
    ind = current(spark, root, indicator_ids(spark)).join(names, "series_id")
    indicators = ind.select(F.col("symbol").alias("series"), "trade_date", "open", "high", "low",
                            "close", F.col("volume").cast("double").alias("volume"))
    return stocks, indicators


def panel_dates(spark: SparkSession, root: str) -> DataFrame:
    """The panel calendar: dates of the wide export and of the indicators' landed rows."""
    export_dates = wide_dates(load_table(spark, root, "wide_quotes"))
    return export_dates.unionByName(trade_dates(spark, root, indicator_ids(spark)))


def processed_series(spark: SparkSession, root: str, fill: str = "stocks") -> DataFrame:
    """The processed panel, long by series.  ``fill="stocks"`` fills only the
    stocks over their own dates; ``fill="all"`` also fills every series on the
    merged calendar."""
    if fill not in ("stocks", "all"):
        raise ValueError("fill must be 'stocks' or 'all'")
    return panel.processed_series(*panel_inputs(spark, root), dates=panel_dates(spark, root),
                                  fill_all=fill == "all")


def build_processed_panel(spark: SparkSession, root: str) -> DataFrame:
    """The processed panel in long form, written to the store (overwriting) and read back."""
    path = source_store(spark, root, "panel", "processed")
    panel.panel_long(processed_series(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("series", "field", "trade_date", "value")


def labelled_panel(spark: SparkSession, root: str, fill: str = "stocks") -> DataFrame:
    """The wide panel with each date's number, the calendar length and its split label."""
    return split.date_cutoff_split(panel.panel_wide(processed_series(spark, root, fill), PANEL_SERIES))


def panel_store(spark: SparkSession, root: str, *parts: str) -> str:
    """Store folder for what is derived from the panel of the present source tables.

    Changed tables get a folder of their own, so nothing stored for older ones is used.
    """
    version = tables_version(spark, root, ["wide_quotes", "daily_bars", "instruments"])
    return source_store(spark, root, "panel", version, *parts)


def split_processed_panel(spark: SparkSession, root: str) -> DataFrame:
    """Label the panel's earliest 80% of dates train and the rest test; write both sets."""
    path = panel_store(spark, root, "split")
    labelled_panel(spark, root).write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.schema("trade_date date, split string").parquet(path).select("trade_date", "split")


def stored_panel(spark: SparkSession, root: str) -> DataFrame:
    """``labelled_panel`` read from the stored train and test sets, which are prepared only where they are missing."""
    path = panel_store(spark, root, "split")
    if not is_complete(spark, path):
        split_processed_panel(spark, root)
    values = ", ".join(f"`{c}` double" for c in panel.panel_columns(PANEL_SERIES))
    return spark.read.schema(f"trade_date date, date_idx bigint, n_dates bigint, {values}, split string").parquet(path)


def pivot_indicator_panel(spark: SparkSession, root: str) -> DataFrame:
    """The six indicators side by side by date, without any fill."""
    _, indicators = panel_inputs(spark, root)
    return panel.panel_wide(indicators, INDICATOR_SYMBOLS)


def merge_market_panel(spark: SparkSession, root: str) -> DataFrame:
    """The core stocks' bars beside the six indicators' on every date that either has.

    Both panels are stored first, in buckets of dates, and joined from there without a
    shuffle.  Indicator columns are named ``market_<symbol>_<field>``.
    """
    stocks, indicators = panel_inputs(spark, root)
    sides = {
        "stocks": panel.panel_wide(panel.collapse_repeated_dates(stocks), CORE_STOCKS),
        "indicators": panel.prefix_columns(panel.panel_wide(indicators, INDICATOR_SYMBOLS), "market"),
    }
    stored = [write_bucketed(side, source_store(spark, root, "panel", f"wide_{name}"), "trade_date") for name, side in sides.items()]
    return panel.merge_panels(*stored)


def select_feature_columns(spark: SparkSession, root: str) -> DataFrame:
    """For each core stock target, its feature columns in panel order, numbered from 1."""
    present = load_table(spark, root, "instruments").select(F.col("symbol").alias("series")).distinct()
    layout = [(t, i + 1, c, c.rsplit("_", 1)[0]) for t in TARGETS
              for i, c in enumerate(panel.feature_columns(PANEL_SERIES, t))]
    table = spark.createDataFrame(layout, "target string, ordinal int, feature string, series string")
    return table.join(present, "series", "left_semi").select("target", "ordinal", "feature")


def assemble_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each panel date's 73 feature values packed into one vector per core stock target."""
    wide = panel.panel_wide(processed_series(spark, root), PANEL_SERIES)
    return panel.feature_vectors(wide, PANEL_SERIES, TARGETS)


def expand_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The feature vectors unpacked into named values beside their label."""
    wide = panel.panel_wide(processed_series(spark, root), PANEL_SERIES)
    vectors = panel.feature_vectors(wide, PANEL_SERIES, TARGETS, label=True)
    return panel.expand_vectors(vectors, PANEL_SERIES, TARGETS)


def _frames(spark: SparkSession, root: str, which: str, labelled: bool) -> DataFrame:
    # Train dates are the first dates of the calendar, test dates follow them,
    # so each set is numbered from 0 by an offset, without another calendar.
    lab = stored_panel(spark, root).where(F.col("split") == which)
    offset = F.lit(0) if which == "train" else split.train_size(F.col("n_dates"))
    numbered = lab.withColumn("date_idx", F.col("date_idx") - offset)
    cols = panel.panel_columns(PANEL_SERIES)
    vec = numbered.select("trade_date", "date_idx", *TARGETS, F.array(*cols).alias("vec"))
    framed = frames.block_frames(vec, "vec", FRAME_LENGTH)
    per_target = F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("y"),
                 F.array(*[F.lit(cols.index(c)) for c in panel.feature_columns(PANEL_SERIES, t)])
                 .alias("keep"))
        for t in TARGETS])).alias("_t")
    x = F.transform("frame", lambda r: F.transform("_t.keep", lambda i: F.get(r, i)))
    out = [F.col("_t.target").alias("target"), "trade_date", x.alias("x")]
    if labelled:
        out.append(F.col("_t.y").alias("y"))
    return framed.select("trade_date", "frame", per_target).select(*out)

def lstm_training_frames(spark: SparkSession, root: str) -> DataFrame:
    """60-day frames of the 73 features over train dates, each with the target at its day."""
    return _frames(spark, root, "train", labelled=True)


def lstm_scoring_frames(spark: SparkSession, root: str) -> DataFrame:
    """60-day frames over test dates only, dated at the day they forecast."""
    return _frames(spark, root, "test", labelled=False)

