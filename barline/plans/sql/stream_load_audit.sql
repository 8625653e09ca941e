SELECT load_id, min(source_file) AS source_file, max(loaded_at) AS loaded_at,
       count(*) AS rows, count(*) FILTER (WHERE trade_date IS NULL) AS header_rows,
       count(*) FILTER (WHERE close IS NULL OR lower(CAST(close AS VARCHAR)) IN ('nan', '-nan')) AS null_close,
       count(DISTINCT series_id) AS series, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM daily_bars GROUP BY load_id
