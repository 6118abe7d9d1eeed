-- Every non-empty line of every price file, the header being line 1, with its typed fields.
WITH split AS (
    SELECT file_path, fetched_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, list_filter(regexp_split_to_array(file_text, '\r?\n|\r$'), lambda l: l != '') AS lines
        FROM price_files
        WHERE regexp_matches(file_path, '(^|/)daily_[^/]+\.csv$')
    )
), typed AS (
    SELECT *, string_split(line, ',') AS fields, [
        if(isfinite(x), x, NULL)
        FOR x IN [if(regexp_full_match(f, '[0-9.eE+ -]+'), TRY_CAST(f AS FLOAT), NULL) FOR f IN string_split(line, ',')]
    ] AS prices
    FROM split
)
SELECT file_path, fetched_at, line_no, line,
       regexp_extract(file_path, '(?s)^.*/') AS folder,
       regexp_extract(file_path, '(?:^|/)daily_([^/]+)\.csv$', 1) AS symbol,
       CASE WHEN regexp_full_match(fields[1], '\d{4}-\d{2}-\d{2}') AND fields[1] >= '0001'
            THEN TRY_CAST(fields[1] AS DATE)
       END AS trade_date,
       prices[2] AS open_price, prices[3] AS high_price, prices[4] AS low_price, prices[5] AS close_price,
       if(regexp_full_match(fields[6], ' *[+-]?\d+ *'), TRY_CAST(fields[6] AS BIGINT), NULL) AS volume
FROM typed
