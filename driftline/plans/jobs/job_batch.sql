WITH planned AS (
    SELECT job_id, CASE WHEN NOT bool_and(has_file) THEN 'missing_file'
                        WHEN NOT bool_and(runs) THEN 'short_history'
                        ELSE 'done'
                   END AS outcome
    FROM (${job_symbols})
    GROUP BY job_id
), traded AS (
    SELECT job_id, count(*) AS ledger_rows, arg_max(remaining_funds, seq) AS final_cash
    FROM (${forecast_and_backtest})
    GROUP BY job_id
)
SELECT job_id, coalesce(outcome, v.status) AS status, if(outcome = 'done', v.funds, NULL) AS funds,
       ledger_rows, final_cash, (final_cash - v.funds) * 100 / v.funds AS profit_pct
FROM (${job_validation}) v LEFT JOIN planned USING (job_id) LEFT JOIN traded USING (job_id)
