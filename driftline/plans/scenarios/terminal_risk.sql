WITH results AS (
    SELECT symbol, arg_min(price, day_no) AS first_price,
           (arg_max(price, day_no) - first_price) * 100 / first_price AS pct,
           min(price) <= 0.9e0 * first_price AS dips
    FROM (${usable_path_rows})
    GROUP BY symbol, path_id
)
SELECT symbol, n AS n_paths, n_losses, n_dips,
       sorted[(5 * n + 99) // 100] AS p05_pct, sorted[(50 * n + 99) // 100] AS p50_pct,
       sorted[(95 * n + 99) // 100] AS p95_pct, list_avg(sorted[1:(5 * n + 99) // 100]) AS tail_pct
FROM (
    SELECT symbol, count(*) AS n, count(*) FILTER (pct < 0) AS n_losses, count(*) FILTER (dips) AS n_dips,
           list(pct ORDER BY pct) AS sorted
    FROM results
    GROUP BY symbol
)
