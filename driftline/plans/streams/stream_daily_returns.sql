SELECT * FROM (${daily_returns})
