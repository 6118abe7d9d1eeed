SELECT DISTINCT symbol, path_id, day_no, price FROM scenario_paths WHERE isfinite(price) AND price > 0
