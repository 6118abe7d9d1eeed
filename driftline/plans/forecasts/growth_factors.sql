WITH cells AS (${scenario_draws})
SELECT symbol, path_no, day_no, z AS shock, exp(drift + stddev * z) AS factor FROM (${normal_quantile_rule})
