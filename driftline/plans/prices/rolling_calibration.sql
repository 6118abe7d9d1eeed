SELECT symbol, trade_date, n_returns,
       if(n_returns >= 30, m, NULL) AS mean, if(n_returns >= 30, s, NULL) AS stddev,
       mean - 0.5 * stddev * stddev AS drift
FROM (
    SELECT symbol, trade_date, count(log_returns) OVER recent AS n_returns,
           avg(log_returns) OVER recent AS m, stddev_samp(log_returns) OVER recent AS s
    FROM (${daily_returns})
    WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 59 PRECEDING)
)
