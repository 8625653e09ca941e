SELECT upper(regexp_replace(method, '^\s+|\s+$', '', 'g')) AS method, target, run_id, series_id,
       forecast_date, prediction, written_at
FROM landed_forecasts
