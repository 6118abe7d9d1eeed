SELECT distribution, matrix_id, day_no, path_no, symbol,
       CASE WHEN u IS NULL OR NOT (u > 0 AND u < 1) THEN NULL
            WHEN distribution = 'logistic' THEN ln(u / (1 - u))
            WHEN u < 0.5 THEN ln(2 * u)
            ELSE -ln(2 * (1 - u))
       END AS shock,
       exp(drift + stddev * shock) AS factor
FROM (${draw_cells}) JOIN (${calibration}) USING (symbol), (VALUES ('logistic'), ('laplace')) kinds(distribution)
WHERE forecastable
