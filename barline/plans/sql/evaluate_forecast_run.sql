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
  SELECT DISTINCT run_id, upper(regexp_replace(method, '^\s+|\s+$', '', 'g')) AS method, target, series_id, forecast_date,
         CASE WHEN lower(CAST(prediction AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE prediction END AS prediction, written_at
  FROM landed_forecasts
), pairs AS (
  SELECT f.run_id, f.method, f.series_id, f.target, c.trade_date, f.prediction, c.close AS actual
  FROM f JOIN cur c ON c.series_id = f.series_id AND c.trade_date = CAST(f.forecast_date AS DATE)
  WHERE f.prediction IS NOT NULL AND c.close IS NOT NULL
)
SELECT run_id, method, series_id, target,
       count(*) AS n,
       avg((actual - prediction) * (actual - prediction)) AS mse,
       sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
       avg(abs(actual - prediction)) AS mae,
       CASE WHEN var_pop(actual) > 0
            THEN 1 - avg((actual - prediction) * (actual - prediction)) / var_pop(actual) END AS r2
FROM pairs GROUP BY run_id, method, series_id, target
