-- Reads grid(model, symbol, seed, days, drift, stddev, last_close, path_no).
WITH cells AS (
    SELECT *, concat_ws('|', seed, 'draw', symbol, path_no, day_no) AS draw_key, ${uniform_rule} AS u
    FROM (SELECT *, unnest(generate_series(1, days))::INT AS day_no FROM grid)
), steps AS (
    SELECT *, coalesce(lag(exp(drift + stddev * z)) OVER along, last_close) AS step
    FROM (${normal_quantile_rule})
    WINDOW along AS (PARTITION BY model, path_no ORDER BY day_no)
)
SELECT model, symbol, path_no, day_no, product(step) OVER (PARTITION BY model, path_no ORDER BY day_no) AS price
FROM steps
