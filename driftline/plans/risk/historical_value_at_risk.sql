WITH losses AS (
    SELECT portfolio_id, -funds * avg(pct_change) AS loss
    FROM (${portfolio_members}) JOIN (${daily_returns}) USING (symbol)
    WHERE log_returns IS NOT NULL
    GROUP BY portfolio_id, funds, n_symbols, trade_date
    HAVING count(*) = n_symbols
)
SELECT portfolio_id, n_dates, sorted[(n_dates + 19) // 20] AS value_at_risk,
       list_avg(sorted[1:(n_dates + 19) // 20]) AS expected_shortfall, sorted[1] AS worst_loss
FROM (SELECT portfolio_id, count(*) AS n_dates, list(loss ORDER BY loss DESC) AS sorted FROM losses GROUP BY ALL)
WHERE n_dates >= 30
