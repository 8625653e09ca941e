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
), stocks AS (
  SELECT * FROM instruments WHERE kind = 'stock'
), export AS (
  SELECT try_cast(trim(Date) AS DATE) AS day, * FROM wide_quotes
  WHERE regexp_full_match(trim(Date), '\d{4}-\d{2}-\d{2}') AND try_cast(trim(Date) AS DATE) IS NOT NULL
), export_closes AS (
  SELECT 'ARVX' AS symbol, day, try_cast(ARVX_Close AS DOUBLE) AS close FROM export
  UNION ALL
  SELECT 'BLTN' AS symbol, day, try_cast(BLTN_Close AS DOUBLE) AS close FROM export
  UNION ALL
  SELECT 'CQRA' AS symbol, day, try_cast(CQRA_Close AS DOUBLE) AS close FROM export
  UNION ALL
  SELECT 'DVNT' AS symbol, day, try_cast(DVNT_Close AS DOUBLE) AS close FROM export
  UNION ALL
  SELECT 'EKOS' AS symbol, day, try_cast(EKOS_Close AS DOUBLE) AS close FROM export
  UNION ALL
  SELECT 'FYRA' AS symbol, day, try_cast(FYRA_Close AS DOUBLE) AS close FROM export
  UNION ALL
  SELECT 'GLMR' AS symbol, day, try_cast(GLMR_Close AS DOUBLE) AS close FROM export
  UNION ALL
  SELECT 'HXLT' AS symbol, day, try_cast(HXLT_Close AS DOUBLE) AS close FROM export
  UNION ALL
  SELECT 'JNVA' AS symbol, day, try_cast(JNVA_Close AS DOUBLE) AS close FROM export
), sessions AS (
  SELECT trade_date AS day FROM cur WHERE series_id IN (SELECT series_id FROM stocks)
  UNION SELECT day FROM export
), closes AS (
  SELECT series_id, trade_date AS day FROM cur WHERE close IS NOT NULL
  UNION SELECT series_id, day FROM export_closes JOIN stocks USING (symbol)
  WHERE series_id BETWEEN 2001 AND 2009 AND close IS NOT NULL AND lower(CAST(close AS VARCHAR)) NOT IN ('nan', '-nan')
), due AS (
  SELECT s.series_id, s.vendor_ticker, d.day, c.day IS NULL AS missing,
         row_number() OVER (PARTITION BY s.series_id ORDER BY d.day) AS k
  FROM stocks s JOIN sessions d ON d.day >= s.listed_on AND (s.delisted_on IS NULL OR d.day < s.delisted_on)
  LEFT JOIN closes c ON c.series_id = s.series_id AND c.day = d.day
), runs AS (
  SELECT *, k - row_number() OVER (PARTITION BY series_id ORDER BY day) AS run FROM due WHERE missing
)
SELECT series_id, vendor_ticker, min(day) AS start_date, CAST(max(day) + 1 AS DATE) AS end_date, count(*) AS sessions
FROM runs GROUP BY series_id, vendor_ticker, run
