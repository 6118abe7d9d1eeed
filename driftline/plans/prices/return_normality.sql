WITH centred AS (
    SELECT symbol, log_returns, log_returns - avg(log_returns) OVER (PARTITION BY symbol) AS d
    FROM (${daily_returns})
    WHERE log_returns IS NOT NULL
), moments AS (
    SELECT symbol, count(*) AS n_returns, avg(pow(d, 2)) AS m2, avg(pow(d, 3)) AS m3, avg(pow(d, 4)) AS m4
    FROM centred
    GROUP BY symbol
    HAVING count(*) >= 30 AND count(DISTINCT log_returns) > 1
)
SELECT symbol, n_returns, m3 / pow(m2, 1.5) AS skewness, m4 / pow(m2, 2) - 3 AS excess_kurtosis,
       n_returns / 6 * (pow(skewness, 2) + pow(excess_kurtosis, 2) / 4) AS jarque_bera,
       jarque_bera <= 5.991 AS looks_normal
FROM moments
