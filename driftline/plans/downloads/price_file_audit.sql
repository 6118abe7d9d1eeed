WITH counts AS (
    SELECT file_path, any_value(line) FILTER (line_no = 1) AS first_line,
           count(*) FILTER (line_no > 1) AS n_lines,
           count(*) FILTER (line_no > 1 AND trade_date IS NULL) AS n_rejected,
           count(DISTINCT trade_date) FILTER (line_no > 1) AS n_dates,
           count(trade_date) FILTER (line_no > 1 AND close_price IS NULL) AS n_null_close,
           min(trade_date) FILTER (line_no > 1) AS first_date, max(trade_date) FILTER (line_no > 1) AS last_date
    FROM (SELECT file_path FROM price_files) LEFT JOIN (${file_lines}) USING (file_path)
    GROUP BY file_path
)
SELECT file_path,
       CASE WHEN NOT regexp_matches(file_path, '(^|/)daily_[^/]+\.csv$') THEN 'other_file'
            WHEN first_line IS NULL THEN 'empty'
            WHEN NOT regexp_full_match(first_line, '\x{FEFF}?timestamp,open,high,low,close,volume') THEN 'bad_header'
            WHEN n_dates = 0 THEN 'no_rows'
            WHEN n_dates < n_lines OR n_null_close > 0 THEN 'damaged'
            ELSE 'ok'
       END AS status,
       * EXCLUDE (file_path, first_line)
FROM counts
