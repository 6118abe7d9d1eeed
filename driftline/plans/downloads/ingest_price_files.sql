SELECT folder, symbol, trade_date, open_price, high_price, low_price, close_price, volume FROM (${file_bars})
