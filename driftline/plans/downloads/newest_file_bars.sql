SELECT * EXCLUDE (folder)
FROM (${file_bars})
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, file_path DESC) = 1
