-- The days on which any of a book's contracts is quoted, each with the one before.
SELECT *, lag(trade_date) OVER (PARTITION BY book_id ORDER BY trade_date) AS prev_date
FROM (SELECT DISTINCT book_id, trade_date FROM book_contracts JOIN futures_levels USING (contract))
