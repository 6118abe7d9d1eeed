WITH bars AS (
    SELECT *, coalesce(low_price > 0 AND open_price BETWEEN low_price AND high_price
                       AND close_price BETWEEN low_price AND high_price, false) AS is_sound
    FROM (${latest_bars})
), splits AS (
    SELECT symbol, trade_date, if(opened < before, k, 1 / k)::DOUBLE AS ratio
    FROM (
        SELECT symbol, trade_date, open_price::DOUBLE AS opened,
               lag(close_price::DOUBLE) OVER (PARTITION BY symbol ORDER BY trade_date) AS before
        FROM bars
        WHERE is_sound
    )
    JOIN range(2, 11) factors(k) ON abs(greatest(opened / before, before / opened) - k) <= 0.05e0 * k
), adjusted AS (
    SELECT symbol, trade_date, close_price, coalesce(ratio, 1) AS split_ratio,
           close_price::DOUBLE / coalesce(product(ratio) OVER later, 1) AS adjusted_close
    FROM bars LEFT JOIN splits USING (symbol, trade_date)
    WINDOW later AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT * EXCLUDE (previous), if(adjusted_close > 0 AND previous > 0, ln(adjusted_close / previous), NULL) AS log_returns
FROM (SELECT *, lag(adjusted_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous FROM adjusted)
