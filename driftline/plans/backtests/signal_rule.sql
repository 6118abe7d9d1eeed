-- Reads path_rows(path, day_no, price).
WITH RECURSIVE changes AS MATERIALIZED (
    SELECT path, day_no, price, row_number() OVER along AS t,
           coalesce(price - lag(price) OVER along, 0) AS change,
           coalesce(change / lag(price) OVER along, 0) AS pct_change
    FROM path_rows
    WINDOW along AS (PARTITION BY path ORDER BY day_no)
), signal AS (
    SELECT *, 0e0 AS mean_pct_change, 0e0 AS total_pct_change FROM changes WHERE t = 1
    UNION ALL
    SELECT c.*, (s.mean_pct_change + c.pct_change) / c.t, s.total_pct_change + c.pct_change
    FROM signal s JOIN changes c ON c.path = s.path AND c.t = s.t + 1
)
SELECT * FROM signal
