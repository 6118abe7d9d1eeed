WITH starts AS (
    SELECT *, lead(close_price, 19) OVER (PARTITION BY symbol ORDER BY trade_date) AS later_close
    FROM (${rolling_calibration}) JOIN (${price_history}) USING (symbol, trade_date)
), tests AS (
    SELECT symbol, ln(later_close::DOUBLE / close_price::DOUBLE) - 19 * drift AS miss,
           1.6448536269514722e0 * stddev * sqrt(19) AS width
    FROM starts
    WHERE stddev > 1e-9 AND close_price > 0 AND later_close > 0
)
SELECT symbol, count(*) AS n_tests, count(*) FILTER (miss < -width) AS n_below,
       count(*) FILTER (miss > width) AS n_above, count(*) FILTER (abs(miss) <= width) / count(*) AS coverage
FROM tests
GROUP BY symbol
