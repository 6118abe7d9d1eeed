SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY trade_date))::INT AS row_no, * EXCLUDE (symbol)
FROM (${daily_returns})
QUALIFY row_no <= 5
