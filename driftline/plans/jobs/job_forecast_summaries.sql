WITH running AS MATERIALIZED (SELECT *, {job_id: job_id, symbol: symbol} AS model FROM (${job_symbols}) WHERE runs),
grid AS (SELECT *, job_id AS seed, unnest(generate_series(1, iterations)) AS path_no FROM running),
path_rows AS (SELECT model, path_no AS path, day_no, price FROM (${simulation_rule}))
SELECT job_id, symbol, days, iterations, n_returns, variance, stddev, mean, drift,
       start_price, worst_price, average_price, best_price, worst_pct, average_pct, best_pct
FROM running JOIN (${cases_rule}) USING (model)
