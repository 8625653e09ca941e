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
), wide_long AS (
  SELECT 'ARVX' AS symbol, CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) AS trade_date, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(ARVX_Open, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(ARVX_Open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(ARVX_High, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(ARVX_High, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(ARVX_Low, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(ARVX_Low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(ARVX_Close, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(ARVX_Close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(ARVX_Volume, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(ARVX_Volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS volume FROM wide_quotes WHERE regexp_full_match(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL
  UNION ALL
  SELECT 'BLTN' AS symbol, CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) AS trade_date, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(BLTN_Open, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(BLTN_Open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(BLTN_High, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(BLTN_High, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(BLTN_Low, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(BLTN_Low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(BLTN_Close, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(BLTN_Close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(BLTN_Volume, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(BLTN_Volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS volume FROM wide_quotes WHERE regexp_full_match(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL
  UNION ALL
  SELECT 'CQRA' AS symbol, CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) AS trade_date, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(CQRA_Open, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(CQRA_Open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(CQRA_High, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(CQRA_High, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(CQRA_Low, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(CQRA_Low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(CQRA_Close, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(CQRA_Close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(CQRA_Volume, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(CQRA_Volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS volume FROM wide_quotes WHERE regexp_full_match(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL
  UNION ALL
  SELECT 'DVNT' AS symbol, CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) AS trade_date, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(DVNT_Open, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(DVNT_Open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(DVNT_High, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(DVNT_High, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(DVNT_Low, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(DVNT_Low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(DVNT_Close, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(DVNT_Close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(DVNT_Volume, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(DVNT_Volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS volume FROM wide_quotes WHERE regexp_full_match(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL
  UNION ALL
  SELECT 'EKOS' AS symbol, CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) AS trade_date, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(EKOS_Open, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(EKOS_Open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(EKOS_High, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(EKOS_High, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(EKOS_Low, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(EKOS_Low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(EKOS_Close, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(EKOS_Close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(EKOS_Volume, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(EKOS_Volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS volume FROM wide_quotes WHERE regexp_full_match(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL
  UNION ALL
  SELECT 'FYRA' AS symbol, CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) AS trade_date, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(FYRA_Open, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(FYRA_Open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(FYRA_High, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(FYRA_High, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(FYRA_Low, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(FYRA_Low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(FYRA_Close, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(FYRA_Close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(FYRA_Volume, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(FYRA_Volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS volume FROM wide_quotes WHERE regexp_full_match(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL
  UNION ALL
  SELECT 'GLMR' AS symbol, CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) AS trade_date, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(GLMR_Open, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(GLMR_Open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(GLMR_High, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(GLMR_High, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(GLMR_Low, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(GLMR_Low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(GLMR_Close, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(GLMR_Close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(GLMR_Volume, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(GLMR_Volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS volume FROM wide_quotes WHERE regexp_full_match(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL
  UNION ALL
  SELECT 'HXLT' AS symbol, CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) AS trade_date, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(HXLT_Open, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(HXLT_Open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(HXLT_High, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(HXLT_High, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(HXLT_Low, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(HXLT_Low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(HXLT_Close, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(HXLT_Close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(HXLT_Volume, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(HXLT_Volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS volume FROM wide_quotes WHERE regexp_full_match(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL
  UNION ALL
  SELECT 'JNVA' AS symbol, CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) AS trade_date, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(JNVA_Open, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(JNVA_Open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(JNVA_High, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(JNVA_High, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(JNVA_Low, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(JNVA_Low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(JNVA_Close, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(JNVA_Close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close, CASE WHEN isnan(TRY_CAST(trim(regexp_replace(JNVA_Volume, '^\s+|\s+$', '', 'g')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(JNVA_Volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS volume FROM wide_quotes WHERE regexp_full_match(regexp_replace(Date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(regexp_replace(Date, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL
), stock_days AS (
  SELECT symbol AS series, trade_date, max(open) AS open, max(high) AS high, max(low) AS low,
         max(close) AS close, max(volume) AS volume
  FROM wide_long GROUP BY symbol, trade_date
), stock_filled AS (
  SELECT series, trade_date,
         last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
         last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
         last_value(volume IGNORE NULLS) OVER w AS volume
  FROM stock_days
  WINDOW w AS (PARTITION BY series ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), indicator_days AS (
  SELECT i.symbol AS series, c.trade_date, c.open, c.high, c.low, c.close, CAST(c.volume AS DOUBLE) AS volume
  FROM cur c JOIN instruments i ON i.series_id = c.series_id
  WHERE c.series_id IN (1001, 1002, 1003, 1004, 1005, 1006)
), days AS (
  SELECT * FROM stock_filled UNION ALL SELECT * FROM indicator_days
), pcal AS (SELECT DISTINCT trade_date FROM days),
pser AS (SELECT DISTINCT series FROM days),
pgrid AS (
  SELECT s.series, c.trade_date, d.open, d.high, d.low, d.close, d.volume
  FROM pser s CROSS JOIN pcal c LEFT JOIN days d ON d.series = s.series AND d.trade_date = c.trade_date
), psmooth AS (
  SELECT series, trade_date,
         avg(open) OVER w AS open, avg(high) OVER w AS high, avg(low) OVER w AS low,
         avg(close) OVER w AS close, avg(volume) OVER w AS volume
  FROM pgrid
  WINDOW w AS (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
), plong AS (
  SELECT series, 'Close' AS field, trade_date, close AS v FROM psmooth
  UNION ALL SELECT series, 'High', trade_date, high FROM psmooth
  UNION ALL SELECT series, 'Low', trade_date, low FROM psmooth
  UNION ALL SELECT series, 'Open', trade_date, open FROM psmooth
  UNION ALL SELECT series, 'Volume', trade_date, volume FROM psmooth
), panel AS (
  SELECT series, field, trade_date,
         CASE WHEN max(v) OVER (PARTITION BY series, field) > min(v) OVER (PARTITION BY series, field)
              THEN (v - min(v) OVER (PARTITION BY series, field))
                   / (max(v) OVER (PARTITION BY series, field) - min(v) OVER (PARTITION BY series, field))
         END AS value
  FROM plong
)
SELECT series, field, trade_date, value FROM panel
