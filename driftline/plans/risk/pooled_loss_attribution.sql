WITH falls AS MATERIALIZED (
    SELECT symbol, 1 - arg_max(price, day_no) / arg_min(price, day_no) AS fall,
           row_number() OVER (PARTITION BY symbol ORDER BY path_id) AS path_no,
           count(*) OVER (PARTITION BY symbol) AS n_paths
    FROM (${usable_path_rows})
    GROUP BY symbol, path_id
), held AS (
    SELECT symbol, n_paths, sum(funds / n_symbols) AS exposure FROM (${trial_picks}) WHERE trial = 1 GROUP BY ALL
), losses AS MATERIALIZED (
    SELECT symbol, trial, exposure, exposure * fall AS loss,
           if(lower(trim(sector, ' ')) NOT IN ('', 'n/a'), trim(sector, ' '), 'Unknown') AS sector
    FROM (
        SELECT *, concat_ws('|', 42, 'pick', 0, trial, symbol) AS draw_key,
               1 + floor(${uniform_rule} * n_paths)::BIGINT AS path_no
        FROM (SELECT *, unnest(generate_series(1, 1000)) AS trial FROM held)
    )
    JOIN falls USING (symbol, n_paths, path_no)
    LEFT JOIN (${current_listings}) ON symbol = listed_symbol
), per_trial AS MATERIALIZED (
    SELECT grain, name, trial, sum(exposure) AS exposure, sum(loss ORDER BY symbol) AS loss
    FROM (
        SELECT 'symbol' AS grain, symbol AS name, * FROM losses
        UNION ALL SELECT 'sector', sector, * FROM losses
        UNION ALL SELECT 'total', 'ALL', * FROM losses
    )
    GROUP BY ALL
), placed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY grain, name ORDER BY loss DESC, trial) <= 50 AS in_tail FROM per_trial
)
SELECT grain, name, max(exposure) AS exposure, min(loss) FILTER (in_tail) AS value_at_risk,
       avg(loss) FILTER (in_tail) AS expected_shortfall, avg(loss) FILTER (in_total_tail) AS contribution
FROM placed JOIN (SELECT trial, in_tail AS in_total_tail FROM placed WHERE grain = 'total') USING (trial)
GROUP BY ALL
