SELECT portfolio_id, seq, day_no, symbol, price, quantity, market_cost, remaining_funds, insufficient_funds
FROM (${backtest_ledger})
WHERE outlook = 'BUY'
