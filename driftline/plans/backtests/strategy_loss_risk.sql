WITH observations AS (
    SELECT *, {portfolio_id: portfolio_id, trial: trial} AS account
    FROM (${trial_picks}) JOIN (${path_signals}) USING (symbol, path_id)
)
SELECT account.portfolio_id, avg(profit_pct) AS mean_pct, stddev_samp(profit_pct) AS stddev_pct,
       count(*) FILTER (profit_pct < -1e-6) AS n_losses, min(profit_pct) AS worst_pct,
       min(profit_pct, 5)[5] AS p05_pct, list_avg(min(profit_pct, 5)) AS tail_pct
FROM (${totals_rule})
GROUP BY ALL
