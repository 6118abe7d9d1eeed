WITH matrix_rows AS (
    SELECT matrix_id, day_no, symbol, last_close, (max(len(draws)) OVER (PARTITION BY matrix_id, symbol))::INT AS width
    FROM (SELECT DISTINCT * FROM random_draws) JOIN (${calibration}) USING (symbol)
    WHERE forecastable
)
SELECT matrix_id, day_no, path_no, symbol, width AS n_paths,
       CASE WHEN count(*) OVER earlier = count(factor) OVER earlier
            THEN last_close * coalesce(product(factor) OVER earlier, 1)
       END AS price
FROM (SELECT *, unnest(generate_series(1, width))::INT AS path_no FROM matrix_rows)
LEFT JOIN (${factor_arrays}) USING (matrix_id, day_no, path_no, symbol)
WINDOW earlier AS (
    PARTITION BY matrix_id, symbol, path_no ORDER BY day_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
