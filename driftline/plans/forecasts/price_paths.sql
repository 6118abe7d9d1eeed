WITH grid AS (
    SELECT *, symbol AS model, 42 AS seed, 20 AS days, unnest(generate_series(1, 10))::INT AS path_no
    FROM (${calibration})
    WHERE forecastable
)
SELECT symbol, path_no, day_no, price FROM (${simulation_rule})
