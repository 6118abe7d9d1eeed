WITH stressed AS (
    SELECT (symbol, volatility_pct)::STRUCT(symbol VARCHAR, pct INT) AS model, symbol, volatility_pct, last_close,
           c.stddev * volatility_pct / 100 AS stddev, mean - 0.5 * pow(c.stddev * volatility_pct / 100, 2) AS drift
    FROM (${calibration}) c, (VALUES (50), (100), (200), (300)) levels(volatility_pct)
    WHERE forecastable
), grid AS (SELECT *, 42 AS seed, 20 AS days, unnest(generate_series(1, 10)) AS path_no FROM stressed),
path_rows AS (SELECT model, path_no AS path, day_no, price FROM (${simulation_rule}))
SELECT symbol, volatility_pct, stddev, drift, worst_price, average_price, best_price
FROM stressed JOIN (${cases_rule}) USING (model)
