WITH merged AS MATERIALIZED (${merge_price_downloads}),
earlier AS (SELECT symbol, stddev AS old_stddev, drift AS old_drift FROM (${calibration})),
closes AS (SELECT symbol AS series, trade_date, close_price FROM merged)
SELECT symbol, refreshed, n_returns, stddev, drift, last_close, last_date, forecastable, old_stddev, old_drift
FROM (SELECT symbol, bool_or(outcome IN ('inserted', 'updated')) AS refreshed FROM merged GROUP BY symbol)
JOIN (${calibration_rule}) ON series = symbol
LEFT JOIN earlier USING (symbol)
