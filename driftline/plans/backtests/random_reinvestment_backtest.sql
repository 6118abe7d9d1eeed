WITH RECURSIVE exits AS MATERIALIZED (
    SELECT *, lag(entry_day) OVER (PARTITION BY symbol, path_id ORDER BY entry_day) AS day_before
    FROM (${path_exits}) JOIN (${numbered_paths}) USING (symbol, path_id)
), market AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY symbol) AS symbol_no FROM (SELECT DISTINCT symbol, n_paths FROM exits)
), legs AS (
    SELECT portfolio_id, slot, 1 AS leg_no, symbol, entry_day, exit_day, exit_reason,
           floor((funds / n_symbols) / entry_price)::BIGINT AS shares,
           funds / n_symbols + shares * (exit_price - entry_price) AS cash_after
    FROM (${trial_picks}) JOIN exits USING (symbol, path_id)
    WHERE trial = 1 AND day_before IS NULL
    UNION ALL
    SELECT portfolio_id, slot, leg_no + 1, symbol, entry_day, exit_day, exit_reason,
           floor(cash / entry_price)::BIGINT AS bought, cash + bought * (exit_price - entry_price)
    FROM (
        SELECT portfolio_id, slot, leg_no, cash, sold_on, symbol,
               concat_ws('|', 42, 'pick', portfolio_id, 1, symbol) AS draw_key,
               1 + floor(${uniform_rule} * n_paths)::BIGINT AS path_no
        FROM (
            SELECT portfolio_id, slot, leg_no, cash_after AS cash, exit_day AS sold_on,
                   1 + floor(${uniform_rule} * (SELECT count(*) FROM market))::BIGINT AS symbol_no
            FROM (SELECT *, concat_ws('|', 42, 'next', portfolio_id, slot, leg_no) AS draw_key FROM legs)
            WHERE exit_reason != 'horizon'
        )
        JOIN market USING (symbol_no)
    )
    JOIN exits USING (symbol, path_no)
    WHERE entry_day > sold_on AND coalesce(day_before <= sold_on, true)
)
SELECT * FROM legs
