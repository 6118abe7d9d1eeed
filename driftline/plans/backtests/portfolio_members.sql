WITH lists AS (SELECT portfolio_id AS list_id, symbols, funds FROM portfolios WHERE isfinite(funds) AND funds > 0)
SELECT list_id AS portfolio_id, symbol, slot, n_symbols, funds FROM (${members_rule}) JOIN lists USING (list_id)
