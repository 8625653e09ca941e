SELECT 'series_id' AS column_name, count(*) FILTER (WHERE series_id IS NULL) AS nulls FROM daily_bars
UNION ALL
SELECT 'ticker' AS column_name, count(*) FILTER (WHERE ticker IS NULL) AS nulls FROM daily_bars
UNION ALL
SELECT 'trade_date' AS column_name, count(*) FILTER (WHERE trade_date IS NULL) AS nulls FROM daily_bars
UNION ALL
SELECT 'open' AS column_name, count(*) FILTER (WHERE open IS NULL OR lower(CAST(open AS VARCHAR)) IN ('nan', '-nan')) AS nulls FROM daily_bars
UNION ALL
SELECT 'high' AS column_name, count(*) FILTER (WHERE high IS NULL OR lower(CAST(high AS VARCHAR)) IN ('nan', '-nan')) AS nulls FROM daily_bars
UNION ALL
SELECT 'low' AS column_name, count(*) FILTER (WHERE low IS NULL OR lower(CAST(low AS VARCHAR)) IN ('nan', '-nan')) AS nulls FROM daily_bars
UNION ALL
SELECT 'close' AS column_name, count(*) FILTER (WHERE close IS NULL OR lower(CAST(close AS VARCHAR)) IN ('nan', '-nan')) AS nulls FROM daily_bars
UNION ALL
SELECT 'volume' AS column_name, count(*) FILTER (WHERE volume IS NULL) AS nulls FROM daily_bars
UNION ALL
SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS nulls FROM daily_bars
UNION ALL
SELECT 'load_id' AS column_name, count(*) FILTER (WHERE load_id IS NULL) AS nulls FROM daily_bars
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS nulls FROM daily_bars
