SELECT symbol, date_trunc('week', trade_date)::DATE AS week_start, count(*) AS n_days,
       arg_min(open_price, trade_date) FILTER (open_price IS NOT NULL) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, trade_date) FILTER (close_price IS NOT NULL) AS close_price,
       sum(volume)::BIGINT AS volume
FROM (${latest_bars})
GROUP BY symbol, week_start
