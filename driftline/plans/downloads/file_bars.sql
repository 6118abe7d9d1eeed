SELECT * EXCLUDE (line, line_no)
FROM (${file_lines})
WHERE line_no > 1 AND trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY file_path, trade_date
    ORDER BY volume DESC NULLS LAST, close_price DESC NULLS LAST, open_price DESC NULLS LAST,
             high_price DESC NULLS LAST, low_price DESC NULLS LAST
) = 1
