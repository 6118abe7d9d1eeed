WITH observations AS (${past_signals})
SELECT account AS portfolio_id, first_day AS first_date, last_day AS last_date, n_trades, funds, final_cash, profit_pct
FROM (${totals_rule})
