WITH picks AS (
    SELECT *, concat_ws('|', 42, 'pick', portfolio_id, 1, symbol) AS draw_key,
           {symbol: symbol, path_no: 1 + floor(${uniform_rule} * 10)::INT} AS path
    FROM (${portfolio_members}) SEMI JOIN (SELECT symbol FROM (${calibration}) WHERE forecastable) USING (symbol)
    QUALIFY count(*) OVER (PARTITION BY portfolio_id) = n_symbols
), path_rows AS (SELECT {symbol: symbol, path_no: path_no} AS path, day_no, price FROM (${price_paths})),
observations AS (SELECT *, portfolio_id AS account FROM picks JOIN (${signal_rule}) USING (path))
SELECT account AS portfolio_id, n_symbols, n_trades, funds, final_cash, profit_pct FROM (${totals_rule})
