SELECT portfolio_id, symbol, day_no, count(*) OVER member AS n_days, price, mean_pct_change, outlook
FROM (${momentum_signals})
WINDOW member AS (PARTITION BY portfolio_id, symbol)
QUALIFY day_no = max(day_no) OVER member
