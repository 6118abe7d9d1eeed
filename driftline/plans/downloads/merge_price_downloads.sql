WITH both_sides AS (
    SELECT symbol, trade_date, side, fetched_at,
           struct_pack(open_price, high_price, low_price, close_price, volume) AS bar
    FROM (
        SELECT 'stored' AS side, * FROM (${latest_bars})
        UNION ALL BY NAME
        SELECT 'incoming' AS side, * FROM (${newest_file_bars})
    )
), compared AS (
    SELECT symbol, trade_date, s.bar AS stored_bar, i.bar AS incoming_bar,
           CASE WHEN s.side IS NULL THEN 'inserted'
                WHEN i.side IS NULL THEN 'kept'
                WHEN i.fetched_at < s.fetched_at THEN 'stale'
                WHEN i.bar IS NOT DISTINCT FROM s.bar THEN 'unchanged'
                ELSE 'updated'
           END AS outcome
    FROM (SELECT * FROM both_sides WHERE side = 'stored') s
    FULL JOIN (SELECT * FROM both_sides WHERE side = 'incoming') i USING (symbol, trade_date)
)
SELECT symbol, trade_date, unnest(if(outcome IN ('kept', 'stale'), stored_bar, incoming_bar)), outcome FROM compared
