WITH observations AS (${past_signals})
SELECT portfolio_id, symbol, day_no AS last_date, price AS last_price, mean_pct_change, -quantity AS shares_held,
       arg_max(remaining_funds, if(is_liquidation, 0, seq)) OVER (PARTITION BY portfolio_id) AS cash
FROM (${ledger_rule})
QUALIFY is_liquidation
