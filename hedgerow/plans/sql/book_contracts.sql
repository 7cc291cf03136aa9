-- The tickers that each book lists, other than its index.
SELECT DISTINCT book_id, ticker AS contract, index_code
FROM books JOIN hedge_universe USING (book_id)
WHERE ticker <> index_code
