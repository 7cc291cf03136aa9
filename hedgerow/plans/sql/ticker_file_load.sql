-- The raw price rows of each listed contract.
SELECT contract, n_books, count(quote_id) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM (SELECT contract, count(*) AS n_books FROM book_contracts GROUP BY ALL)
LEFT JOIN raw_quotes ON feed = 'futures_prices' AND ticker_root = contract AND ticker_root <> ''
GROUP BY ALL
