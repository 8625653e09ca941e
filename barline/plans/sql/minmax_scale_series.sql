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
)
SELECT series_id, trade_date,
       CASE WHEN max(CAST(open AS DOUBLE)) OVER (PARTITION BY series_id) > min(CAST(open AS DOUBLE)) OVER (PARTITION BY series_id) THEN (CAST(open AS DOUBLE) - min(CAST(open AS DOUBLE)) OVER (PARTITION BY series_id)) / (max(CAST(open AS DOUBLE)) OVER (PARTITION BY series_id) - min(CAST(open AS DOUBLE)) OVER (PARTITION BY series_id)) END AS open,
       CASE WHEN max(CAST(high AS DOUBLE)) OVER (PARTITION BY series_id) > min(CAST(high AS DOUBLE)) OVER (PARTITION BY series_id) THEN (CAST(high AS DOUBLE) - min(CAST(high AS DOUBLE)) OVER (PARTITION BY series_id)) / (max(CAST(high AS DOUBLE)) OVER (PARTITION BY series_id) - min(CAST(high AS DOUBLE)) OVER (PARTITION BY series_id)) END AS high,
       CASE WHEN max(CAST(low AS DOUBLE)) OVER (PARTITION BY series_id) > min(CAST(low AS DOUBLE)) OVER (PARTITION BY series_id) THEN (CAST(low AS DOUBLE) - min(CAST(low AS DOUBLE)) OVER (PARTITION BY series_id)) / (max(CAST(low AS DOUBLE)) OVER (PARTITION BY series_id) - min(CAST(low AS DOUBLE)) OVER (PARTITION BY series_id)) END AS low,
       CASE WHEN max(CAST(close AS DOUBLE)) OVER (PARTITION BY series_id) > min(CAST(close AS DOUBLE)) OVER (PARTITION BY series_id) THEN (CAST(close AS DOUBLE) - min(CAST(close AS DOUBLE)) OVER (PARTITION BY series_id)) / (max(CAST(close AS DOUBLE)) OVER (PARTITION BY series_id) - min(CAST(close AS DOUBLE)) OVER (PARTITION BY series_id)) END AS close,
       CASE WHEN max(CAST(volume AS DOUBLE)) OVER (PARTITION BY series_id) > min(CAST(volume AS DOUBLE)) OVER (PARTITION BY series_id) THEN (CAST(volume AS DOUBLE) - min(CAST(volume AS DOUBLE)) OVER (PARTITION BY series_id)) / (max(CAST(volume AS DOUBLE)) OVER (PARTITION BY series_id) - min(CAST(volume AS DOUBLE)) OVER (PARTITION BY series_id)) END AS volume
FROM cur
