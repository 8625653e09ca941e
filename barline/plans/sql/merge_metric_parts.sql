SELECT part_file, method, stock, mse, rmse, mae, r2 FROM run_metrics
