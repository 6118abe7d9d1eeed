WITH named AS (
    SELECT if(lower(trim(sector, ' ')) NOT IN ('', 'n/a'), trim(sector, ' '), 'Unknown') AS sector,
           if(lower(trim(industry, ' ')) NOT IN ('', 'n/a'), trim(industry, ' '), 'Unknown') AS industry,
           worst_pct, average_pct, best_pct
    FROM (${market_forecast}) LEFT JOIN (${current_listings}) ON symbol = listed_symbol
)
SELECT grain, sector, industry, count(*) AS n_symbols,
       min(worst_pct) AS worst_pct, avg(average_pct) AS average_pct, max(best_pct) AS best_pct
FROM (
    SELECT 'industry' AS grain, * FROM named
    UNION ALL SELECT 'sector', * REPLACE ('ALL' AS industry) FROM named
    UNION ALL SELECT 'market', * REPLACE ('ALL' AS sector, 'ALL' AS industry) FROM named
)
GROUP BY grain, sector, industry
