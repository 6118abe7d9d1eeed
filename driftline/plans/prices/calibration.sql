WITH closes AS (SELECT symbol AS series, trade_date, close_price FROM (${latest_bars}))
SELECT series AS symbol, * EXCLUDE (series) FROM (${calibration_rule})
