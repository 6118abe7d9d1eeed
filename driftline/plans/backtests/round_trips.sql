WITH trades AS (
    SELECT *, min(if(quantity < 0, seq, NULL)) OVER (PARTITION BY portfolio_id, symbol ORDER BY seq DESC) AS sale_seq
    FROM (${backtest_ledger})
    WHERE quantity != 0
)
SELECT portfolio_id, symbol, (row_number() OVER (PARTITION BY portfolio_id, symbol ORDER BY sale_seq))::INT AS trip_no,
       arg_min(day_no, seq) AS entry_day, arg_max(day_no, seq) AS exit_day, count(*) - 1 AS n_buys,
       (sum(quantity) FILTER (quantity > 0))::BIGINT AS shares, sum(market_cost) FILTER (quantity > 0) AS cost,
       arg_max(market_cost, seq) AS proceeds, arg_max(is_liquidation, seq) AS by_liquidation
FROM trades
GROUP BY portfolio_id, symbol, sale_seq
