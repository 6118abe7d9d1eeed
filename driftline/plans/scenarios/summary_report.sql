-- Going through text takes the shortest decimal form to two places, halves away from zero.
WITH figures AS (
    SELECT symbol, n_days, n_paths, [
        printf('%8s', if(x < 0, '-', '') || abs(x)::VARCHAR::DECIMAL(38, 20)::DECIMAL(38, 2)::VARCHAR)
        FOR x IN [start_price, worst_price, worst_pct, average_price, average_pct, best_price, best_pct]
    ] AS shown
    FROM (${scenario_cases})
)
SELECT symbol, unnest(generate_series(1, 7))::INT AS line_no, unnest([
    'Simulation estimation summary for ' || symbol || ' symbol.',
    'Length of Simulation: ' || n_days,
    'Number of iterations: ' || n_paths,
    'Starting Price: ' || shown[1],
    'Estimated Market Price (worst)  : ' || shown[2] || ',' || shown[3],
    'Estimated Market Price (average): ' || shown[4] || ',' || shown[5],
    'Estimated Market Price (best)   : ' || shown[6] || ',' || shown[7]
]) AS line
FROM figures
