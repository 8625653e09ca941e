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
), rated AS (
  SELECT l.*, avg((c.close - l.prediction) * (c.close - l.prediction)) OVER (
           PARTITION BY l.run_id, l.series_id, l.target, l.method ORDER BY l.trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS past
  FROM latest l LEFT JOIN cur c ON c.series_id = l.series_id AND c.trade_date = l.trade_date AND abs(c.close) < 'inf'::DOUBLE
), days AS (
  SELECT *, count(past) OVER day AS known, count(*) FILTER (WHERE past = 0) OVER day AS flawless
  FROM rated WINDOW day AS (PARTITION BY run_id, series_id, target, trade_date)
), weighed AS (
  SELECT *, CASE WHEN flawless > 0 THEN CASE WHEN past = 0 THEN 1.0 END
                 WHEN known > 0 THEN 1 / past ELSE 1.0 END AS weight
  FROM days
)
SELECT run_id, series_id, target, trade_date, count(weight) AS methods,
       sum(weight * prediction) / sum(weight) AS prediction
FROM weighed GROUP BY run_id, series_id, target, trade_date
