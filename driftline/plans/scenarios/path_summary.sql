SELECT symbol, path_id, count(*) AS n_days, avg(price) AS mean,
       if(count(*) > 1 AND min(price) = max(price), 0, stddev_samp(price)) AS stddev,
       min(price) AS min_price,
       list(price ORDER BY price)[(5 * count(*) + 99) // 100] AS p05,
       list(price ORDER BY price)[(50 * count(*) + 99) // 100] AS p50,
       list(price ORDER BY price)[(95 * count(*) + 99) // 100] AS p95,
       max(price) AS max_price
FROM (${usable_path_rows})
GROUP BY symbol, path_id
