-- Reads closes(series, trade_date, close_price).
SELECT series, trade_date, close_price,
       close_price - previous AS change,
       change::DOUBLE / nullif(previous::DOUBLE, 0) AS pct_change,
       CASE WHEN 1 + pct_change = 1 THEN pct_change
            WHEN pct_change > -1 THEN ln(1 + pct_change) * pct_change / ((1 + pct_change) - 1)
       END AS log_returns
FROM (SELECT *, lag(close_price) OVER (PARTITION BY series ORDER BY trade_date) AS previous FROM closes)
