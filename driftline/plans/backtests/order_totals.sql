SELECT portfolio_id, symbol, count(*) FILTER (quantity > 0) AS n_buys,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS shares_bought,
       count(*) FILTER (quantity < 0 AND NOT is_liquidation) AS n_sales,
       coalesce(sum(market_cost) FILTER (quantity > 0), 0) AS buy_cost,
       coalesce(sum(market_cost) FILTER (quantity < 0 AND NOT is_liquidation), 0) AS sale_proceeds,
       sum(market_cost) FILTER (is_liquidation) AS liquidation_proceeds,
       sale_proceeds + liquidation_proceeds - buy_cost AS profit
FROM (${backtest_ledger})
GROUP BY portfolio_id, symbol
