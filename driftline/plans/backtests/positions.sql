SELECT portfolio_id, seq, day_no, symbol, quantity,
       (sum(quantity) OVER (PARTITION BY portfolio_id, symbol ORDER BY seq))::BIGINT AS shares_held,
       shares_held * price AS position_value
FROM (${backtest_ledger})
