SELECT portfolio_id, trial, symbol, n_paths, path_id FROM (${trial_picks}) WHERE trial <= 10
