WITH listings AS (SELECT listed_symbol AS symbol, true AS listed, company_name FROM (${current_listings})),
priced AS (SELECT symbol, count(*) AS n_dates FROM (${latest_bars}) GROUP BY symbol),
held AS (SELECT symbol, count(*) AS n_portfolios FROM (${portfolio_members}) GROUP BY symbol)
SELECT symbol, coalesce(listed, false) AS listed, company_name, coalesce(n_dates, 0) AS n_dates,
       coalesce(n_portfolios, 0) AS n_portfolios, coalesce(forecastable, false) AS forecastable
FROM (SELECT symbol FROM listings UNION SELECT symbol FROM priced UNION SELECT symbol FROM held)
LEFT JOIN listings USING (symbol)
LEFT JOIN priced USING (symbol)
LEFT JOIN held USING (symbol)
LEFT JOIN (${calibration}) USING (symbol)
