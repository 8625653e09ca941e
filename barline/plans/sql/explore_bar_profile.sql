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
), long AS (
  SELECT series_id, trade_date, 'open' AS field, CAST(open AS DOUBLE) AS value FROM cur
  UNION ALL
  SELECT series_id, trade_date, 'high' AS field, CAST(high AS DOUBLE) AS value FROM cur
  UNION ALL
  SELECT series_id, trade_date, 'low' AS field, CAST(low AS DOUBLE) AS value FROM cur
  UNION ALL
  SELECT series_id, trade_date, 'close' AS field, CAST(close AS DOUBLE) AS value FROM cur
  UNION ALL
  SELECT series_id, trade_date, 'volume' AS field, CAST(volume AS DOUBLE) AS value FROM cur
)
SELECT series_id, field, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long GROUP BY series_id, field
