SELECT * EXCLUDE (draw_key)
FROM (
    SELECT symbol, path_no::INT AS path_no, day_no::INT AS day_no, drift, stddev,
           concat_ws('|', 42, 'draw', symbol, path_no, day_no) AS draw_key, ${uniform_rule} AS u
    FROM (${calibration}), generate_series(1, 10) paths(path_no), generate_series(1, 20) days(day_no)
    WHERE forecastable
)
