SELECT symbol, n_returns, stddev, drift, last_close, last_date, forecastable FROM (${calibration})
