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
SELECT c.trade_date,
       max(CASE WHEN i.symbol = 'BMX' THEN CAST(c.close AS DOUBLE) END) AS BMX_Close,
       max(CASE WHEN i.symbol = 'BMX' THEN CAST(c.high AS DOUBLE) END) AS BMX_High,
       max(CASE WHEN i.symbol = 'BMX' THEN CAST(c.low AS DOUBLE) END) AS BMX_Low,
       max(CASE WHEN i.symbol = 'BMX' THEN CAST(c.open AS DOUBLE) END) AS BMX_Open,
       max(CASE WHEN i.symbol = 'BMX' THEN CAST(c.volume AS DOUBLE) END) AS BMX_Volume,
       max(CASE WHEN i.symbol = 'TKC' THEN CAST(c.close AS DOUBLE) END) AS TKC_Close,
       max(CASE WHEN i.symbol = 'TKC' THEN CAST(c.high AS DOUBLE) END) AS TKC_High,
       max(CASE WHEN i.symbol = 'TKC' THEN CAST(c.low AS DOUBLE) END) AS TKC_Low,
       max(CASE WHEN i.symbol = 'TKC' THEN CAST(c.open AS DOUBLE) END) AS TKC_Open,
       max(CASE WHEN i.symbol = 'TKC' THEN CAST(c.volume AS DOUBLE) END) AS TKC_Volume,
       max(CASE WHEN i.symbol = 'IND30' THEN CAST(c.close AS DOUBLE) END) AS IND30_Close,
       max(CASE WHEN i.symbol = 'IND30' THEN CAST(c.high AS DOUBLE) END) AS IND30_High,
       max(CASE WHEN i.symbol = 'IND30' THEN CAST(c.low AS DOUBLE) END) AS IND30_Low,
       max(CASE WHEN i.symbol = 'IND30' THEN CAST(c.open AS DOUBLE) END) AS IND30_Open,
       max(CASE WHEN i.symbol = 'IND30' THEN CAST(c.volume AS DOUBLE) END) AS IND30_Volume,
       max(CASE WHEN i.symbol = 'R10Y' THEN CAST(c.close AS DOUBLE) END) AS R10Y_Close,
       max(CASE WHEN i.symbol = 'R10Y' THEN CAST(c.high AS DOUBLE) END) AS R10Y_High,
       max(CASE WHEN i.symbol = 'R10Y' THEN CAST(c.low AS DOUBLE) END) AS R10Y_Low,
       max(CASE WHEN i.symbol = 'R10Y' THEN CAST(c.open AS DOUBLE) END) AS R10Y_Open,
       max(CASE WHEN i.symbol = 'R10Y' THEN CAST(c.volume AS DOUBLE) END) AS R10Y_Volume,
       max(CASE WHEN i.symbol = 'AUM' THEN CAST(c.close AS DOUBLE) END) AS AUM_Close,
       max(CASE WHEN i.symbol = 'AUM' THEN CAST(c.high AS DOUBLE) END) AS AUM_High,
       max(CASE WHEN i.symbol = 'AUM' THEN CAST(c.low AS DOUBLE) END) AS AUM_Low,
       max(CASE WHEN i.symbol = 'AUM' THEN CAST(c.open AS DOUBLE) END) AS AUM_Open,
       max(CASE WHEN i.symbol = 'AUM' THEN CAST(c.volume AS DOUBLE) END) AS AUM_Volume,
       max(CASE WHEN i.symbol = 'CRD' THEN CAST(c.close AS DOUBLE) END) AS CRD_Close,
       max(CASE WHEN i.symbol = 'CRD' THEN CAST(c.high AS DOUBLE) END) AS CRD_High,
       max(CASE WHEN i.symbol = 'CRD' THEN CAST(c.low AS DOUBLE) END) AS CRD_Low,
       max(CASE WHEN i.symbol = 'CRD' THEN CAST(c.open AS DOUBLE) END) AS CRD_Open,
       max(CASE WHEN i.symbol = 'CRD' THEN CAST(c.volume AS DOUBLE) END) AS CRD_Volume
FROM cur c JOIN instruments i ON i.series_id = c.series_id
WHERE c.series_id IN (1001, 1002, 1003, 1004, 1005, 1006)
GROUP BY c.trade_date
