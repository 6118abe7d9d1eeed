SELECT symbol, day_no, count(DISTINCT portfolio_id) AS n_portfolios,
       count(DISTINCT portfolio_id) FILTER (quantity != 0) AS n_trading,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS shares_bought,
       coalesce(sum(-quantity) FILTER (quantity < 0), 0)::BIGINT AS shares_sold,
       coalesce(sum(market_cost) FILTER (quantity > 0), 0) AS buy_value,
       coalesce(sum(market_cost) FILTER (quantity < 0), 0) AS sell_value
FROM (${backtest_ledger})
GROUP BY symbol, day_no
