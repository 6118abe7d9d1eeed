WITH observations AS (SELECT *, portfolio_id AS account FROM (${member_signals}))
SELECT portfolio_id, seq, day_no, symbol, price, change, pct_change, mean_pct_change, quantity, market_cost,
       remaining_funds, outlook, insufficient_funds, is_liquidation
FROM (${ledger_rule})
