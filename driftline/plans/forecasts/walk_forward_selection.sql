WITH month_ends AS MATERIALIZED (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month, close_price::DOUBLE AS price, drift
    FROM (${price_history}) JOIN (${rolling_calibration}) USING (symbol, trade_date)
    WHERE close_price > 0
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol, month)
), candidates AS (
    SELECT entry.symbol, (entry.month + INTERVAL 1 MONTH)::DATE AS month_start, entry.drift,
           later.price / entry.price AS growth
    FROM month_ends entry
    LEFT JOIN month_ends later ON later.symbol = entry.symbol AND later.month = entry.month + INTERVAL 1 MONTH
    WHERE entry.drift IS NOT NULL AND entry.month < (SELECT max(month) FROM month_ends)
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY month_start) AS n,
           row_number() OVER (PARTITION BY month_start ORDER BY round(drift, 9) DESC, symbol) AS place
    FROM candidates
)
SELECT *, 10000 * product(realized_growth) OVER (PARTITION BY quintile ORDER BY month_start) AS equity
FROM (
    SELECT month_start, (1 + 5 * (place - 1) // n)::INT AS quintile, count(*) AS n_symbols,
           count(*) - count(growth) AS n_unpriced, avg(exp(19 * drift)) AS forecast_growth,
           avg(coalesce(growth, 1)) AS realized_growth
    FROM ranked
    WHERE n >= 5
    GROUP BY ALL
)
