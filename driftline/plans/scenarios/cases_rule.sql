-- Reads path_rows(model, path, day_no, price).
SELECT model, count(*) AS n_paths, max(n) AS n_days, arg_min(first_price, path) AS start_price,
       min(sorted[(5 * n + 99) // 100]) AS worst_price,
       min(sorted[(50 * n + 99) // 100]) AS average_price,
       max(sorted[(95 * n + 99) // 100]) AS best_price,
       (worst_price - start_price) * 100 / start_price AS worst_pct,
       (average_price - start_price) * 100 / start_price AS average_pct,
       (best_price - start_price) * 100 / start_price AS best_pct
FROM (
    SELECT model, path, count(*) AS n, arg_min(price, day_no) AS first_price, list(price ORDER BY price) AS sorted
    FROM path_rows
    GROUP BY model, path
)
GROUP BY model
