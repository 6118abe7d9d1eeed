WITH closes AS (SELECT file_path AS series, trade_date, close_price FROM (${file_bars})),
oldest AS (
    SELECT *, (row_number() OVER (PARTITION BY series ORDER BY trade_date))::INT AS row_no
    FROM (${returns_rule})
    QUALIFY row_no <= 5
)
SELECT job_id, symbol, 'returns' AS stage, row_no,
       unnest(['close_price', 'change', 'pct_change', 'log_returns']) AS column_name, trade_date,
       unnest([close_price::DOUBLE, change::DOUBLE, pct_change, log_returns]) AS value
FROM (SELECT job_id, symbol, file_path FROM (${job_symbols}) WHERE runs) JOIN oldest ON series = file_path
UNION ALL
SELECT job_id, symbol, unnest(['factors', 'prices']), day_no, 'c_' || path_no, NULL, unnest([factor, price])
FROM (${job_path_matrices})
WHERE day_no <= 5
