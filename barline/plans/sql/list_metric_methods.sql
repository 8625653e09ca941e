SELECT method, count(*) AS rows FROM run_metrics GROUP BY method
