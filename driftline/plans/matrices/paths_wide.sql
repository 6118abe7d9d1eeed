SELECT matrix_id, day_no, symbol, n_paths, p[1] AS c_1, p[2] AS c_2, p[3] AS c_3, p[4] AS c_4, p[5] AS c_5,
       p[6] AS c_6, p[7] AS c_7, p[8] AS c_8, p[9] AS c_9, p[10] AS c_10
FROM (SELECT matrix_id, day_no, symbol, n_paths, list(price ORDER BY path_no) AS p FROM (${price_arrays}) GROUP BY ALL)
