WITH ranked AS (
    SELECT symbol, log_returns, row_number() OVER (PARTITION BY symbol ORDER BY log_returns) AS return_rank
    FROM (${daily_returns})
    WHERE log_returns IS NOT NULL
), chosen AS (
    SELECT symbol, path_no, day_no, last_close, 1 + floor(u * n_returns)::BIGINT AS return_rank
    FROM (${scenario_draws}) JOIN (${calibration}) USING (symbol)
)
SELECT symbol, path_no, day_no, last_close * coalesce(product(exp(log_returns)) OVER earlier, 1) AS price
FROM chosen JOIN ranked USING (symbol, return_rank)
WINDOW earlier AS (PARTITION BY symbol, path_no ORDER BY day_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
