-- Each member's signals on its closes within the portfolio's period; day_no holds the date.
WITH members AS (
    SELECT m.*, {portfolio_id: portfolio_id, slot: slot} AS path, start_date, end_date
    FROM (${portfolio_members}) m JOIN portfolios USING (portfolio_id)
), path_rows AS (
    SELECT path, trade_date AS day_no, close_price::DOUBLE AS price
    FROM members JOIN (${price_history}) USING (symbol)
    WHERE close_price > 0 AND coalesce(trade_date >= start_date, true) AND coalesce(trade_date <= end_date, true)
    QUALIFY count(DISTINCT slot) OVER (PARTITION BY portfolio_id) = n_symbols
)
SELECT *, portfolio_id AS account FROM members JOIN (${signal_rule}) USING (path)
