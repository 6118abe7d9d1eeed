WITH signals AS MATERIALIZED (${member_signals}),
observations AS (
    SELECT * REPLACE (if(strategy = 'momentum', mean_pct_change, total_pct_change / t) AS mean_pct_change),
           {portfolio_id: portfolio_id, strategy: strategy} AS account
    FROM signals, (VALUES ('momentum'), ('running_mean')) rules(strategy)
), holdings AS (
    SELECT portfolio_id, funds, floor((funds / n_symbols) / arg_min(price, day_no)) AS shares,
           arg_max(price, day_no) - arg_min(price, day_no) AS gain
    FROM signals
    GROUP BY portfolio_id, symbol, funds, n_symbols
)
SELECT account.portfolio_id, account.strategy, n_trades, final_cash, profit_pct FROM (${totals_rule})
UNION ALL
SELECT portfolio_id, 'buy_and_hold', 2 * count(*) FILTER (shares > 0), funds + sum(shares * gain),
       sum(shares * gain) * 100 / funds
FROM holdings
GROUP BY portfolio_id, funds
