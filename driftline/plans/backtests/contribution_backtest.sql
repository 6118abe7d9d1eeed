WITH signals AS MATERIALIZED (${member_signals}),
due AS (
    SELECT c.*, min([s.day_no, s.slot]) AS before_row
    FROM (SELECT DISTINCT * FROM contributions WHERE isfinite(amount) AND amount > 0 AND day_no >= 1) c
    JOIN signals s ON s.portfolio_id = c.portfolio_id AND s.day_no >= c.day_no
    GROUP BY ALL
), observations AS (
    SELECT *, portfolio_id AS account
    FROM signals
    LEFT JOIN (
        SELECT portfolio_id, before_row[1] AS day_no, before_row[2] AS slot,
               list(amount ORDER BY due.day_no, contribution_id) AS payments
        FROM due
        GROUP BY portfolio_id, before_row
    ) USING (portfolio_id, day_no, slot)
)
SELECT account AS portfolio_id, count(amount) AS n_payments, funds, coalesce(sum(amount), 0) AS paid_in, final_cash,
       final_cash - funds - paid_in AS profit
FROM (${totals_rule}) LEFT JOIN due ON due.portfolio_id = account
GROUP BY account, funds, final_cash
