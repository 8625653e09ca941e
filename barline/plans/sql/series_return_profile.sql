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
), priced AS (
  SELECT series_id, trade_date, CASE WHEN close > 0 THEN close END AS p FROM cur
), framed AS (
  SELECT series_id, trade_date, p,
         last_value(p IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY trade_date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
         max(p) OVER (PARTITION BY series_id ORDER BY trade_date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM priced
), returns AS (
  SELECT *, CASE WHEN p IS NOT NULL AND prev IS NOT NULL THEN ln(p / prev) END AS r FROM framed
)
SELECT series_id, count(r) AS n_returns, avg(r) AS mean_return, stddev_samp(r) AS volatility,
       stddev_samp(r) * sqrt(252) AS annual_volatility, min(p / peak - 1) AS max_drawdown,
       min(CASE WHEN p IS NOT NULL THEN trade_date END) AS first_date,
       max(CASE WHEN p IS NOT NULL THEN trade_date END) AS last_date
FROM returns
GROUP BY series_id
HAVING min(CASE WHEN p IS NOT NULL THEN trade_date END) IS NOT NULL
