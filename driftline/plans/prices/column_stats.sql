SELECT symbol, column_name, count(x) AS n_values, var_samp(x) AS variance, stddev_samp(x) AS stddev, avg(x) AS mean
FROM (
    SELECT symbol, unnest(['close_price', 'change', 'pct_change', 'log_returns']) AS column_name,
           unnest([close_price::DOUBLE, change::DOUBLE, pct_change, log_returns]) AS x
    FROM (${daily_returns})
)
GROUP BY ALL
