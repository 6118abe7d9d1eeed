WITH observations AS (
    SELECT *, {symbol: symbol, path_id: path_id} AS account, 0 AS slot, 1 AS n_symbols, 10000e0 AS funds
    FROM (${path_signals})
)
SELECT account.symbol, count(*) AS n_paths, sum(n_trades)::BIGINT AS n_trades,
       avg(final_cash) AS mean_cash, min(final_cash) AS min_cash, max(final_cash) AS max_cash
FROM (${totals_rule})
GROUP BY ALL
