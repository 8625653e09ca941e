WITH valid AS (
  SELECT series_id, ticker, trade_date,
         CASE WHEN lower(CAST(open AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(high AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(close AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE close END AS close,
         volume, source_file, load_id, loaded_at
  FROM daily_bars
  WHERE trade_date IS NOT NULL AND series_id IS NOT NULL
)
SELECT series_id, ticker, trade_date, open, high, low, close, volume, source_file, load_id, loaded_at FROM valid
