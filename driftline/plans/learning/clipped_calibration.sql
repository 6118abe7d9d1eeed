WITH RECURSIVE passes AS (
    SELECT symbol, 0 AS n_rounds, count(*) AS n_returns, list(log_returns) AS kept
    FROM (${daily_returns})
    WHERE log_returns IS NOT NULL
    GROUP BY symbol
    HAVING count(*) >= 2
    UNION ALL
    SELECT symbol, n_rounds + 1, n_returns, inside
    FROM (
        SELECT *, list_filter(kept, lambda r: abs(r - centre) <= 4 * spread) AS inside
        FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS spread FROM passes)
        WHERE list_min(kept) < list_max(kept)
    )
    WHERE len(inside) < len(kept)
)
SELECT symbol, n_rounds, len(kept) AS n_kept, n_returns - len(kept) AS n_dropped,
       list_avg(kept) AS mean, list_stddev_samp(kept) AS stddev, mean - 0.5 * stddev * stddev AS drift
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY symbol)
