SELECT split_part(substr(source_file, 20), '/', 1) AS series, trade_date,
       CASE WHEN lower(CAST(open AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE open END AS open,
       CASE WHEN lower(CAST(high AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE high END AS high,
       CASE WHEN lower(CAST(low AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE low END AS low,
       CASE WHEN lower(CAST(close AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE close END AS close,
       CAST(volume AS DOUBLE) AS volume, source_file, loaded_at
FROM daily_bars
WHERE starts_with(source_file, 'landing/indicators/') AND trade_date IS NOT NULL
