-- The latest version of every dated bar, with NaN and infinite prices null.
SELECT symbol, trade_date,
       if(isfinite(open_price), open_price, NULL) AS open_price,
       if(isfinite(high_price), high_price, NULL) AS high_price,
       if(isfinite(low_price), low_price, NULL) AS low_price,
       if(isfinite(close_price), close_price, NULL) AS close_price,
       volume, fetched_at
FROM daily_prices
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
