SELECT portfolio_id, seq, day_no, symbol, price, remaining_funds FROM (${backtest_ledger}) WHERE insufficient_funds
