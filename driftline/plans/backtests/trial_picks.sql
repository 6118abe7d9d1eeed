-- The picks of a hundred trials, with each member's place in its portfolio.
WITH numbered AS (${numbered_paths}),
tradable AS (
    SELECT *
    FROM (${portfolio_members}) JOIN (SELECT DISTINCT symbol, n_paths FROM numbered) USING (symbol)
    QUALIFY count(*) OVER (PARTITION BY portfolio_id) = n_symbols
)
SELECT portfolio_id, trial, symbol, slot, n_symbols, funds, n_paths, path_id
FROM (
    SELECT *, concat_ws('|', 42, 'pick', portfolio_id, trial, symbol) AS draw_key,
           1 + floor(${uniform_rule} * n_paths)::BIGINT AS path_no
    FROM (SELECT *, unnest(generate_series(1, 100))::INT AS trial FROM tradable)
)
JOIN numbered USING (symbol, n_paths, path_no)
