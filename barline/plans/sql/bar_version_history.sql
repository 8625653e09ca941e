WITH valid AS (
  SELECT series_id, ticker, trade_date,
         CASE WHEN lower(CAST(open AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(high AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(close AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE close END AS close,
         volume, source_file, load_id, loaded_at
  FROM daily_bars
  WHERE trade_date IS NOT NULL AND series_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY series_id, trade_date, loaded_at
    ORDER BY load_id DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM valid
), known AS (
  SELECT series_id, trade_date, loaded_at, open, high, low, close, volume,
         row_number() OVER bar AS k, lag(open) OVER bar AS o, lag(high) OVER bar AS h, lag(low) OVER bar AS l,
         lag(close) OVER bar AS c, lag(volume) OVER bar AS v
  FROM ranked WHERE rn = 1
  WINDOW bar AS (PARTITION BY series_id, trade_date ORDER BY loaded_at)
)
SELECT series_id, trade_date, row_number() OVER bar AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER bar AS valid_to, open, high, low, close, volume
FROM known
WHERE k = 1 OR open IS DISTINCT FROM o OR high IS DISTINCT FROM h OR low IS DISTINCT FROM l
   OR close IS DISTINCT FROM c OR volume IS DISTINCT FROM v
WINDOW bar AS (PARTITION BY series_id, trade_date ORDER BY loaded_at)
