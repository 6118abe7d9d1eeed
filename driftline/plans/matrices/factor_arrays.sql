WITH cells AS (${draw_cells})
SELECT matrix_id, day_no, path_no, symbol, n_paths, exp(drift + stddev * z) AS factor
FROM (${normal_quantile_rule}) JOIN (${calibration}) USING (symbol)
WHERE forecastable
