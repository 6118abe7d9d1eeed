WITH members AS (${portfolio_members}),
known AS (SELECT * FROM (${daily_returns}) WHERE log_returns IS NOT NULL),
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_portfolios
    FROM members a JOIN members b ON a.portfolio_id = b.portfolio_id AND a.symbol < b.symbol
    GROUP BY ALL
), measured AS (
    SELECT symbol_a, symbol_b, count(*) AS n_dates,
           CASE WHEN count(*) >= 30
                     AND min(a.log_returns) < max(a.log_returns) AND min(b.log_returns) < max(b.log_returns)
                THEN corr(a.log_returns, b.log_returns)
           END AS correlation
    FROM pairs JOIN known a ON a.symbol = symbol_a JOIN known b ON b.symbol = symbol_b AND b.trade_date = a.trade_date
    GROUP BY symbol_a, symbol_b
)
SELECT symbol_a, symbol_b, n_portfolios, coalesce(n_dates, 0) AS n_dates, correlation
FROM pairs LEFT JOIN measured USING (symbol_a, symbol_b)
