-- The recurrence unrolled: every earlier squared return, with its weight.
WITH numbered AS (
    SELECT symbol, trade_date, log_returns, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS t
    FROM (${daily_returns})
    WHERE log_returns IS NOT NULL
)
SELECT today.symbol, today.trade_date,
       sqrt(sum(if(past.t = 1, 1, 0.06e0) * pow(0.94e0, today.t - past.t) * pow(past.log_returns, 2))) AS volatility
FROM numbered today JOIN numbered past ON past.symbol = today.symbol AND past.t <= today.t
GROUP BY ALL
