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
  SELECT c.* FROM cur c JOIN instruments i ON i.series_id = c.series_id WHERE i.kind = 'stock'
), scal AS (
  SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS k, count(*) OVER () AS d
  FROM (SELECT DISTINCT trade_date FROM stocks) t
), sids AS (SELECT DISTINCT series_id FROM stocks),
sgrid AS (
  SELECT s.series_id, c.trade_date, c.k, c.d, b.open, b.close
  FROM sids s CROSS JOIN scal c LEFT JOIN stocks b ON b.series_id = s.series_id AND b.trade_date = c.trade_date
), sfill AS (
  SELECT series_id, trade_date, k, d,
         last_value(open IGNORE NULLS) OVER w AS open, last_value(close IGNORE NULLS) OVER w AS close
  FROM sgrid WINDOW w AS (PARTITION BY series_id ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), ssmooth AS (
  SELECT series_id, trade_date, k, d, avg(open) OVER w AS open, avg(close) OVER w AS close
  FROM sfill WINDOW w AS (PARTITION BY series_id ORDER BY trade_date ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
), sscaled AS (
  SELECT series_id, trade_date, k <= (d * 4) // 5 AS is_train,
         CASE WHEN max(open) OVER s > min(open) OVER s
              THEN (open - min(open) OVER s) / (max(open) OVER s - min(open) OVER s) END AS open,
         CASE WHEN max(close) OVER s > min(close) OVER s
              THEN (close - min(close) OVER s) / (max(close) OVER s - min(close) OVER s) END AS close
  FROM ssmooth WINDOW s AS (PARTITION BY series_id)
), fit AS (
  SELECT series_id, count(*) AS m, regr_slope(close, open) AS b, regr_intercept(close, open) AS a
  FROM sscaled WHERE is_train AND open IS NOT NULL AND close IS NOT NULL GROUP BY series_id
), preds AS (
  SELECT s.series_id, s.trade_date, s.close AS actual, f.a + f.b * s.open AS prediction
  FROM sscaled s JOIN fit f ON f.series_id = s.series_id
  WHERE NOT s.is_train AND s.open IS NOT NULL AND s.close IS NOT NULL AND f.m >= 2 AND f.b IS NOT NULL
)
SELECT series_id,
       count(*) AS n,
       avg((actual - prediction) * (actual - prediction)) AS mse,
       sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
       avg(abs(actual - prediction)) AS mae,
       CASE WHEN var_pop(actual) > 0
            THEN 1 - avg((actual - prediction) * (actual - prediction)) / var_pop(actual) END AS r2
FROM preds GROUP BY series_id
