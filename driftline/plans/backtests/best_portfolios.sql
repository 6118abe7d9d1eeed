SELECT (row_number() OVER (ORDER BY round(mean_pct, 6) DESC, portfolio_id))::INT AS rank_no,
       portfolio_id, symbols, mean_pct, p05_pct
FROM (${strategy_loss_risk})
JOIN (
    SELECT portfolio_id, string_agg(symbol, ',' ORDER BY slot) AS symbols FROM (${portfolio_members}) GROUP BY ALL
) USING (portfolio_id)
QUALIFY rank_no <= 10
