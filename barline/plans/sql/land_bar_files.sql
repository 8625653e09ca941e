WITH deliveries AS (
  SELECT source_file, load_id, max(loaded_at) AS delivered_at
  FROM daily_bars WHERE source_file LIKE '%.csv'
  GROUP BY source_file, load_id
), newest AS (
  SELECT source_file, load_id FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY delivered_at DESC, load_id DESC) AS rn
    FROM deliveries) d
  WHERE rn = 1
)
SELECT b.series_id, b.ticker, b.trade_date, b.open, b.high, b.low, b.close, b.volume,
       b.source_file, b.load_id, b.loaded_at
FROM daily_bars b JOIN newest n ON b.source_file = n.source_file AND b.load_id = n.load_id
