-- Every symbol of every valid job, with the calibration of its file and whether the job runs.
WITH closes AS (SELECT file_path AS series, trade_date, close_price FROM (${file_bars})),
requests AS (
    SELECT *, unnest(string_split(symbols, ',')) AS symbol,
           generate_subscripts(string_split(symbols, ','), 1) - 1 AS slot
    FROM (${job_validation})
    WHERE status = 'valid'
)
SELECT *, file_path IN (SELECT file_path FROM price_files) AS has_file,
       bool_and(coalesce(forecastable, false)) OVER (PARTITION BY job_id) AS runs
FROM (SELECT *, folder || 'daily_' || symbol || '.csv' AS file_path FROM requests)
LEFT JOIN (${calibration_rule}) ON series = file_path
