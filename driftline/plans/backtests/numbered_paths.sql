SELECT symbol, path_id, row_number() OVER (PARTITION BY symbol ORDER BY path_id) AS path_no,
       count(*) OVER (PARTITION BY symbol) AS n_paths
FROM (SELECT DISTINCT symbol, path_id FROM (${usable_path_rows}))
