SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_days,
       count(log_returns) AS n_returns, exp(sum(log_returns)) AS growth, stddev_samp(log_returns) AS stddev,
       arg_max(close_price, trade_date) FILTER (close_price IS NOT NULL) AS last_close
FROM (${daily_returns})
GROUP BY ALL
