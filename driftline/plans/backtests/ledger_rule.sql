-- Reads observations(account, slot, n_symbols, funds, day_no, price, mean_pct_change, ...), and, if it is there,
-- its column payments: the amounts to add to cash, one by one, before the row.
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT *, (row_number() OVER (
        PARTITION BY account ORDER BY is_liquidation, if(is_liquidation, NULL, day_no), slot
    ))::INT AS seq
    FROM (
        SELECT *, false AS is_liquidation FROM observations
        UNION ALL BY NAME
        SELECT COLUMNS(lambda name: name != 'payments'), []::DOUBLE[] AS payments, true AS is_liquidation
        FROM observations
        QUALIFY day_no = max(day_no) OVER (PARTITION BY account, slot)
    )
), books AS (
    SELECT account, 0 AS seq, 0::BIGINT AS quantity, funds::DOUBLE AS remaining_funds,
           false AS insufficient_funds, list_resize([]::BIGINT[], n_symbols, 0) AS held
    FROM entries
    WHERE seq = 1
    UNION ALL
    SELECT account, seq, shares, cash - shares * price, buys AND cash <= price,
           list_transform(held, lambda h, i: if(i = slot + 1, h + shares, h))
    FROM (
        SELECT e.account, e.seq, e.slot, e.price, b.held,
               list_reduce([b.remaining_funds] || coalesce(e.payments, []), lambda total, x: total + x) AS cash,
               NOT e.is_liquidation AND e.mean_pct_change >= 0 AS buys,
               CASE WHEN NOT buys THEN -b.held[e.slot + 1]
                    WHEN cash <= e.price THEN 0
                    WHEN e.mean_pct_change = 0 THEN floor((e.funds / e.n_symbols) / e.price)::BIGINT
                    ELSE floor((cash / e.n_symbols) / e.price)::BIGINT
               END AS shares
        FROM books b JOIN entries e ON e.account = b.account AND e.seq = b.seq + 1
    )
)
SELECT * EXCLUDE (held), abs(quantity) * price AS market_cost,
       if(is_liquidation OR mean_pct_change < 0, 'SELL', 'BUY') AS outlook
FROM entries JOIN books USING (account, seq)
