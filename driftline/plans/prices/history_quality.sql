WITH raw AS (
    SELECT symbol, count(*) AS n_rows, count(*) - count(trade_date) AS n_undated,
           count(DISTINCT trade_date) AS n_dates, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM daily_prices GROUP BY symbol
), revised AS (
    SELECT symbol, count(*) AS n_revised
    FROM (
        SELECT symbol FROM daily_prices WHERE trade_date IS NOT NULL AND isfinite(close_price)
        GROUP BY symbol, trade_date HAVING count(DISTINCT close_price) > 1
    )
    GROUP BY symbol
), chosen AS (
    SELECT symbol, count(*) FILTER (close_price IS NULL OR close_price <= 0) AS n_bad_close,
           count(*) FILTER (high_price < low_price) AS n_bad_range, max(gap)::INT AS longest_gap
    FROM (
        SELECT *, trade_date - lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS gap
        FROM (${latest_bars})
    )
    GROUP BY symbol
)
SELECT symbol, n_rows, n_undated, n_dates, coalesce(n_revised, 0) AS n_revised,
       coalesce(n_bad_close, 0) AS n_bad_close, coalesce(n_bad_range, 0) AS n_bad_range,
       longest_gap, first_date, last_date
FROM raw LEFT JOIN revised USING (symbol) LEFT JOIN chosen USING (symbol)
