WITH observations AS (SELECT *, portfolio_id AS account FROM (${member_signals}))
SELECT account AS portfolio_id, n_symbols, funds, final_cash, profit_pct FROM (${totals_rule})
