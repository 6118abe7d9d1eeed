WITH quotes AS (SELECT symbol, trade_date, close_price::DOUBLE AS price FROM (${price_history}) WHERE close_price > 0),
ends AS (
    SELECT portfolio_id, symbol, m.funds / n_symbols AS budget,
           if(start_date IS NULL, min(trade_date), max(trade_date) FILTER (trade_date <= start_date)) AS bought_on,
           max(trade_date) FILTER (end_date IS NULL OR trade_date <= end_date) AS sold_on
    FROM (${portfolio_members}) m JOIN portfolios USING (portfolio_id) LEFT JOIN quotes USING (symbol)
    WHERE coalesce(start_date <= end_date, true)
    GROUP BY portfolio_id, symbol, budget, start_date
)
SELECT portfolio_id, e.symbol, buy.trade_date AS entry_date, sale.trade_date AS exit_date,
       buy.price AS entry_price, sale.price AS exit_price, floor(budget / buy.price)::BIGINT AS shares,
       shares * (exit_price - entry_price) AS profit
FROM ends e
LEFT JOIN quotes buy ON buy.symbol = e.symbol AND buy.trade_date = if(sold_on IS NULL, NULL, bought_on)
LEFT JOIN quotes sale ON sale.symbol = e.symbol AND sale.trade_date = if(bought_on IS NULL, NULL, sold_on)
