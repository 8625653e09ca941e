"""Declared schemas of the stored tables; nothing is inferred on read."""

from pyspark.sql import types as T

DAILY_BARS = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("vendor_ticker", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("description", T.StringType()),
])

LANDED_FORECASTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("forecast_date", T.TimestampNTZType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("written_at", T.TimestampType()),
])

RUN_METRICS = T.StructType([
    T.StructField("part_file", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("stock", T.StringType()),
    T.StructField("mse", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
])

# The nine core stocks of the wide quote export, in export column order.
CORE_STOCKS = ["ARVX", "BLTN", "CQRA", "DVNT", "EKOS", "FYRA", "GLMR", "HXLT", "JNVA"]
# Their series ids.
CORE_STOCK_IDS = list(range(2001, 2010))
# Fields of one bar, in the column order of the wide export.
WIDE_FIELDS = ["Close", "High", "Low", "Open", "Volume"]

WIDE_QUOTES = T.StructType(
    [T.StructField("Date", T.StringType())]
    + [T.StructField(f"{s}_{f}", T.StringType()) for s in CORE_STOCKS for f in WIDE_FIELDS]
)

# Series ids of the six market indicators that join the core stocks in the panel.
INDICATOR_IDS = [1001, 1002, 1003, 1004, 1005, 1006]
# Their symbols, in panel column order.
INDICATOR_SYMBOLS = ["BMX", "TKC", "IND30", "R10Y", "AUM", "CRD"]
# Panel column left out of every feature set: the rate series has no volume.
EXCLUDED_FEATURE = "R10Y_Volume"

PRICE_FIELDS = ["open", "high", "low", "close"]
BAR_FIELDS = ["open", "high", "low", "close", "volume"]

TABLE_SCHEMAS = {
    "daily_bars": DAILY_BARS,
    "instruments": INSTRUMENTS,
    "landed_forecasts": LANDED_FORECASTS,
    "run_metrics": RUN_METRICS,
    "wide_quotes": WIDE_QUOTES,
}
