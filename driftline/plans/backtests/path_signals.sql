WITH path_rows AS (SELECT {symbol: symbol, path_id: path_id} AS path, day_no, price FROM (${usable_path_rows}))
SELECT path.symbol, path.path_id, * EXCLUDE (path) FROM (${signal_rule})
