WITH trades AS MATERIALIZED (
    SELECT *, price * sum(quantity) OVER (PARTITION BY portfolio_id, symbol ORDER BY seq) AS position_value,
           lead(day_no) OVER (PARTITION BY portfolio_id, symbol ORDER BY seq) AS next_day
    FROM (${backtest_ledger})
    WHERE NOT is_liquidation
), closing_cash AS (
    SELECT portfolio_id, day_no, arg_max(remaining_funds, seq) AS cash FROM trades GROUP BY ALL
), valued AS (
    SELECT c.*, sum(position_value) AS holdings
    FROM closing_cash c
    JOIN trades t ON t.portfolio_id = c.portfolio_id AND t.day_no <= c.day_no AND coalesce(next_day > c.day_no, true)
    GROUP BY ALL
)
SELECT portfolio_id, day_no, cash, holdings, cash + holdings AS equity,
       greatest(funds, max(equity) OVER (PARTITION BY portfolio_id ORDER BY day_no)) AS peak,
       (peak - equity) / peak AS drawdown
FROM valued JOIN portfolios USING (portfolio_id)
