SELECT part_file, method, stock, 'MSE' AS metric, mse AS value FROM run_metrics
UNION ALL
SELECT part_file, method, stock, 'RMSE' AS metric, rmse AS value FROM run_metrics
UNION ALL
SELECT part_file, method, stock, 'MAE' AS metric, mae AS value FROM run_metrics
UNION ALL
SELECT part_file, method, stock, 'R2' AS metric, r2 AS value FROM run_metrics
