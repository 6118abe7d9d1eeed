SELECT * FROM (${trial_picks}) JOIN (${path_signals}) USING (symbol, path_id) WHERE trial = 1
