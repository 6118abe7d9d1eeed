SELECT portfolio_id, seq, day_no, symbol, price, quantity, market_cost, remaining_funds
FROM (${backtest_ledger})
WHERE is_liquidation
