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
), labelled AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY trade_date)
                      <= (count(*) OVER (PARTITION BY series_id) * 4) // 5
                 THEN 'train' ELSE 'test' END AS split
  FROM cur
), last AS (
  SELECT series_id, max(trade_date) FILTER (WHERE split = 'train') AS last_train,
         count(*) FILTER (WHERE split = 'train') AS n_train,
         count(*) FILTER (WHERE split = 'test') AS n_test
  FROM labelled GROUP BY series_id
)
SELECT series_id, CAST(step AS INTEGER) AS step, CAST(last_train + CAST(step AS INTEGER) AS DATE) AS forecast_date
FROM last, LATERAL (SELECT unnest(range(1, n_test + 1)) AS step) s
WHERE n_train >= 1 AND n_test >= 1
