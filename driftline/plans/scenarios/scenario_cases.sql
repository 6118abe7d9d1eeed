WITH path_rows AS (SELECT symbol AS model, path_id AS path, day_no, price FROM (${usable_path_rows}))
SELECT model AS symbol, * EXCLUDE (model) FROM (${cases_rule})
