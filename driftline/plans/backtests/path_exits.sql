-- For a purchase on any row of any path, where and why it is sold.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, path_id ORDER BY day_no) AS t FROM (${usable_path_rows})
), held AS (
    SELECT symbol, path_id, bought.day_no AS entry_day, bought.price AS entry_price,
           later.day_no AS exit_day, later.price AS exit_price,
           later.t - (min([-later.price, later.t]) OVER since_entry)[2] AS rows_since_high,
           lead(later.t) OVER since_entry IS NULL AS is_last
    FROM numbered bought JOIN numbered later USING (symbol, path_id)
    WHERE later.t >= bought.t
    WINDOW since_entry AS (PARTITION BY symbol, path_id, bought.t ORDER BY later.t)
)
SELECT symbol, path_id, entry_day, entry_price, exit_day, exit_price,
       CASE WHEN exit_price <= 0.95e0 * entry_price THEN 'stop_loss'
            WHEN exit_price > entry_price AND rows_since_high >= 5 THEN 'plateau'
            WHEN is_last THEN 'horizon'
       END AS exit_reason
FROM held
WHERE exit_reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, path_id, entry_day ORDER BY exit_day) = 1
