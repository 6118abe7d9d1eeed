WITH cells AS (${draw_cells})
SELECT matrix_id, day_no, path_no, u, z FROM (${normal_quantile_rule})
