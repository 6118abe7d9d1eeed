SELECT symbol, trade_date, close_price, log_returns,
       (log_returns - lag(mean) OVER by_date) / lag(stddev) OVER by_date AS z_score
FROM (${daily_returns}) JOIN (${rolling_calibration}) USING (symbol, trade_date)
WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY lag(stddev) OVER by_date > 1e-9 AND abs(z_score) > 5
