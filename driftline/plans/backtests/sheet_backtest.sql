WITH path_rows AS (
    SELECT {symbol: symbol, place: dense_rank() OVER (PARTITION BY symbol ORDER BY sheet_id, path_no)} AS path,
           day_no, price
    FROM (${stack_sheets})
    WHERE isfinite(price) AND price > 0
), picks AS (
    SELECT *, concat_ws('|', 42, 'pick', portfolio_id, 1, symbol) AS draw_key,
           {symbol: symbol, place: 1 + floor(${uniform_rule} * n_paths)::BIGINT} AS path
    FROM (${portfolio_members})
    JOIN (SELECT path.symbol, max(path.place) AS n_paths FROM path_rows GROUP BY ALL) USING (symbol)
    QUALIFY count(*) OVER (PARTITION BY portfolio_id) = n_symbols
), observations AS (SELECT *, portfolio_id AS account FROM picks JOIN (${signal_rule}) USING (path))
SELECT account AS portfolio_id, n_symbols, n_trades, funds, final_cash, profit_pct FROM (${totals_rule})
