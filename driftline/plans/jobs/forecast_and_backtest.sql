WITH grid AS MATERIALIZED (
    SELECT * EXCLUDE (draw_key), {job_id: job_id, symbol: symbol} AS model, job_id AS seed,
           1 + floor(${uniform_rule} * iterations)::INT AS path_no
    FROM (SELECT *, concat_ws('|', job_id, 'pick', job_id, 1, symbol) AS draw_key FROM (${job_symbols}) WHERE runs)
), path_rows AS (SELECT model AS path, day_no, price FROM (${simulation_rule})),
observations AS (SELECT *, job_id AS account FROM grid JOIN (${signal_rule}) ON path = model)
SELECT job_id, seq, day_no, symbol, path_no, price, change, pct_change, mean_pct_change, quantity, market_cost,
       remaining_funds, outlook, insufficient_funds, is_liquidation
FROM (${ledger_rule})
