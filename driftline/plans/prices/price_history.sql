SELECT symbol, trade_date, close_price, (row_number() OVER (PARTITION BY symbol ORDER BY trade_date))::INT AS row_no
FROM (${latest_bars})
