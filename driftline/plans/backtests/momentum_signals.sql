SELECT portfolio_id, symbol, day_no, path_id, price, change, pct_change, mean_pct_change,
       if(mean_pct_change >= 0, 'BUY', 'SELL') AS outlook
FROM (${member_signals})
