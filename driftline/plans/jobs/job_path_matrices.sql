WITH cells AS (
    SELECT *, concat_ws('|', job_id, 'draw', symbol, path_no, day_no) AS draw_key, ${uniform_rule} AS u
    FROM (
        SELECT *, unnest(generate_series(1, days))::INT AS day_no
        FROM (SELECT *, unnest(generate_series(1, iterations))::INT AS path_no FROM (${job_symbols}) WHERE runs)
    )
), steps AS (
    SELECT *, exp(drift + stddev * z) AS factor, coalesce(lag(factor) OVER along, last_close) AS step
    FROM (${normal_quantile_rule})
    WINDOW along AS (PARTITION BY job_id, symbol, path_no ORDER BY day_no)
)
SELECT job_id, symbol, day_no, path_no, iterations AS n_paths, factor,
       product(step) OVER (PARTITION BY job_id, symbol, path_no ORDER BY day_no) AS price
FROM steps
