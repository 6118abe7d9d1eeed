WITH observations AS (
    SELECT * REPLACE (amount::BIGINT AS funds), {portfolio_id: portfolio_id, amount: amount} AS account
    FROM (${member_signals}), (VALUES (100), (1000), (10000), (100000), (1000000)) amounts(amount)
)
SELECT account.portfolio_id, funds, n_trades, n_rejected, final_cash, profit_pct FROM (${totals_rule})
