SELECT *
FROM (
    SELECT sheet_id, day_no, unnest(generate_series(1, 10))::INT AS path_no, symbol,
           unnest([c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10]) AS price
    FROM (SELECT DISTINCT * FROM scenario_sheets)
)
WHERE price IS NOT NULL
