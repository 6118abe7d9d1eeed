-- Reads lists(list_id, symbols).
SELECT list_id, symbol, (row_number() OVER (PARTITION BY list_id ORDER BY min(place)) - 1)::INT AS slot,
       (count(*) OVER (PARTITION BY list_id))::INT AS n_symbols
FROM (
    SELECT list_id, upper(trim(unnest(string_split(symbols, ',')), ' ')) AS symbol,
           generate_subscripts(string_split(symbols, ','), 1) AS place
    FROM lists
)
WHERE symbol != ''
GROUP BY list_id, symbol
