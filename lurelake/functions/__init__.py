"""Column expressions and the small LSTM network trained by forecasting tasks."""
