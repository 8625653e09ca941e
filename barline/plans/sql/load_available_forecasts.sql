WITH req AS (
  SELECT m.method, i.series_id, i.symbol || '_Close' AS target
  FROM instruments i CROSS JOIN (VALUES ('LSTM'), ('ARIMA'), ('VAR')) AS m(method)
  WHERE i.kind = 'stock'
), stored AS (
  SELECT upper(regexp_replace(method, '^\s+|\s+$', '', 'g')) AS method, series_id, count(*) AS n
  FROM landed_forecasts GROUP BY ALL
)
SELECT r.method, r.series_id, r.target,
       CASE WHEN s.n IS NULL THEN 'missing' ELSE 'found' END AS status,
       coalesce(s.n, 0) AS rows
FROM req r LEFT JOIN stored s ON s.method = r.method AND s.series_id = r.series_id
