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
), f AS (
  SELECT run_id, upper(regexp_replace(method, '^\s+|\s+$', '', 'g')) AS method, target, series_id,
         CAST(forecast_date AS DATE) AS trade_date, prediction, written_at
  FROM landed_forecasts
  WHERE prediction IS NOT NULL AND lower(CAST(prediction AS VARCHAR)) NOT IN ('nan', '-nan', 'inf', '-inf')
), latest AS (
  SELECT run_id, method, target, series_id, trade_date, prediction
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, method, target, series_id, trade_date
                                     ORDER BY written_at DESC, prediction DESC) AS rn FROM f) ranked
  WHERE rn = 1
), closes AS (
  SELECT series_id, trade_date, close, lag(close) OVER (PARTITION BY series_id ORDER BY trade_date) AS previous
  FROM cur WHERE close > 0 AND close < 'inf'::DOUBLE
), pairs AS (
  SELECT l.*, c.close, c.previous
  FROM latest l JOIN closes c ON c.series_id = l.series_id AND c.trade_date = l.trade_date
  WHERE c.previous IS NOT NULL
)
SELECT run_id, method, series_id, target, count(*) AS n,
       avg(CASE WHEN (prediction > previous) = (close > previous) THEN 1 ELSE 0 END) AS hit_rate,
       product(CASE WHEN prediction > previous THEN close / previous ELSE 1 END) AS strategy_growth,
       product(close / previous) AS hold_growth,
       CASE WHEN sum((close - previous) * (close - previous)) > 0
            THEN sum((close - prediction) * (close - prediction)) / sum((close - previous) * (close - previous)) END AS error_ratio
FROM pairs GROUP BY run_id, method, series_id, target
