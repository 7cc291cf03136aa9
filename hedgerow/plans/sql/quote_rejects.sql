-- Each unusable quote and its number of copies.
SELECT feed, quote_id, reason, ticker, count(*) AS n_copies FROM raw_quotes WHERE reason IS NOT NULL GROUP BY ALL
