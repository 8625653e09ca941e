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
), versions AS (
  SELECT series_id, trade_date, count(*) AS versions FROM (
    SELECT DISTINCT series_id, trade_date, open, high, low, close, volume FROM valid) v
  GROUP BY series_id, trade_date
), agg AS (
  SELECT series_id, trade_date, count(DISTINCT load_id) AS deliveries,
         min(close) AS min_close, max(close) AS max_close
  FROM valid GROUP BY series_id, trade_date
)
SELECT a.series_id, a.trade_date, v.versions, a.deliveries, a.min_close, a.max_close,
       c.close AS winning_close
FROM agg a JOIN versions v USING (series_id, trade_date)
JOIN cur c USING (series_id, trade_date)
WHERE v.versions >= 2
