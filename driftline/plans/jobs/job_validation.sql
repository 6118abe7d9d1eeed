WITH lists AS (SELECT job_id AS list_id, args[2] AS symbols FROM sim_jobs),
cleaned AS (
    SELECT list_id AS job_id, string_agg(symbol, ',' ORDER BY slot) AS symbols, n_symbols
    FROM (${members_rule})
    GROUP BY ALL
), checked AS (
    SELECT job_id, symbols, n_symbols, [trim(argument, ' ') FOR argument IN args] AS a,
           CASE WHEN lower(trim(job_class, ' ')) IS DISTINCT FROM '--simulate' THEN 'bad_class'
                WHEN a[1] != '' AND n_symbols > 0
                     AND regexp_full_match(a[3], '[0-9]{1,9}') AND TRY_CAST(a[3] AS INT) >= 1
                     AND regexp_full_match(a[4], '[0-9]{1,9}') AND TRY_CAST(a[4] AS INT) >= 1
                     AND regexp_full_match(a[5], '[0-9]+(\.[0-9]+)?')
                     AND TRY_CAST(a[5] AS DOUBLE) > 0 AND isfinite(TRY_CAST(a[5] AS DOUBLE)) THEN 'valid'
                ELSE 'bad_args'
           END AS status
    FROM sim_jobs LEFT JOIN cleaned USING (job_id)
)
SELECT job_id, status, if(ends_with(a[1], '/'), a[1], a[1] || '/') AS folder, symbols, n_symbols,
       TRY_CAST(a[3] AS INT) AS days, TRY_CAST(a[4] AS INT) AS iterations, TRY_CAST(a[5] AS DOUBLE) AS funds
FROM checked
WHERE status = 'valid'
UNION ALL BY NAME
SELECT job_id, status FROM checked WHERE status != 'valid'
