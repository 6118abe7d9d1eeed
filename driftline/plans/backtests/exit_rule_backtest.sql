SELECT portfolio_id, symbol, floor((funds / n_symbols) / entry_price)::BIGINT AS shares, entry_price,
       exit_reason, exit_day, exit_price, shares * (exit_price - entry_price) AS profit
FROM (${trial_picks}) JOIN (${path_exits}) USING (symbol, path_id)
WHERE trial = 1
QUALIFY row_number() OVER (PARTITION BY portfolio_id, symbol ORDER BY entry_day) = 1
