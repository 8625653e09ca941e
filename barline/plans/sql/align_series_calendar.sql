WITH valid AS (
  SELECT series_id, ticker, trade_date,
         CASE WHEN lower(CAST(open AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(high AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(close AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE close END AS close,
         volume, source_file, load_id, loaded_at
  FROM daily_bars
  WHERE trade_date IS NOT NULL AND series_id IS NOT NULL
), cur AS (
  SELECT series_id, trade_date, ticker, open, high, low, close, volume, load_id, loaded_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, trade_date
      ORDER BY loaded_at DESC, load_id DESC, close DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST,
               ticker DESC NULLS LAST) AS rn
    FROM valid) ranked
  WHERE rn = 1
), cal AS (SELECT DISTINCT trade_date FROM cur),
ids AS (SELECT DISTINCT series_id FROM cur),
grid AS (
  SELECT i.series_id, c.trade_date, b.open, b.high, b.low, b.close, b.volume
  FROM ids i CROSS JOIN cal c
  LEFT JOIN cur b ON b.series_id = i.series_id AND b.trade_date = c.trade_date
)
SELECT * FROM grid
