WITH grid AS (
    SELECT *, symbol AS model, 42 AS seed, 20 AS days, unnest(generate_series(1, 1280)) AS path_no
    FROM (${calibration})
    WHERE forecastable
), estimates AS (
    SELECT symbol, n_paths, avg(price) AS mean_price, stddev_samp(price) / sqrt(n_paths) AS std_error
    FROM (${simulation_rule})
    JOIN (VALUES (10), (20), (40), (80), (160), (320), (640), (1280)) sizes(n_paths) ON path_no <= n_paths
    WHERE day_no = 20
    GROUP BY symbol, n_paths
)
SELECT *, std_error <= 0.01e0 * mean_price AS converged
FROM estimates
WHERE converged OR n_paths = 1280
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY n_paths) = 1
