SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, file_path FROM (${newest_file_bars})
