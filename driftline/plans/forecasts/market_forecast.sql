WITH path_rows AS (SELECT symbol AS model, path_no AS path, day_no, price FROM (${price_paths}))
SELECT model AS symbol, * EXCLUDE (model, n_paths, n_days) FROM (${cases_rule})
