"""Per-series forecasting models fitted in parallel: linear, ARIMA and LSTM."""
