SELECT matrix_id, day_no, symbol, len(draws)::INT AS n_paths,
       generate_subscripts(draws, 1)::INT AS path_no, unnest(draws) AS u
FROM (SELECT DISTINCT * FROM random_draws)
