WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS reached, unnest([symbol_b, symbol_a]) AS onward
    FROM (${holding_correlations})
    WHERE correlation >= 0.4e0
), reach AS (
    SELECT symbol, symbol AS reached FROM (${portfolio_members})
    UNION
    SELECT symbol, onward FROM reach JOIN links USING (reached)
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
