-- Reads closes(series, trade_date, close_price).
SELECT series, n_returns, variance, sqrt(variance) AS stddev, mean, mean - 0.5 * variance AS drift,
       last_close, last_date, coalesce(n_returns >= 2 AND last_close > 0, false) AS forecastable
FROM (
    SELECT series, count(log_returns) AS n_returns, var_samp(log_returns) AS variance, avg(log_returns) AS mean,
           (arg_max(close_price, trade_date) FILTER (close_price IS NOT NULL))::DOUBLE AS last_close,
           max(trade_date) FILTER (close_price IS NOT NULL) AS last_date
    FROM (${returns_rule})
    GROUP BY series
)
