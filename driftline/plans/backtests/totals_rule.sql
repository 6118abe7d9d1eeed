-- Reads the same observations as ledger_rule.
SELECT *, (final_cash - funds) * 100 / funds AS profit_pct
FROM (
    SELECT account, n_symbols, funds, min(day_no) AS first_day, max(day_no) AS last_day,
           count(*) FILTER (quantity != 0) AS n_trades, count(*) FILTER (insufficient_funds) AS n_rejected,
           arg_max(remaining_funds, seq) AS final_cash
    FROM (${ledger_rule})
    GROUP BY account, n_symbols, funds
)
