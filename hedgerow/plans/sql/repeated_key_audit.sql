-- Daily keys with more than one usable row.
SELECT feed, ticker_root, field_name, trade_date, count(*) AS n_rows, count(DISTINCT quote_id) AS n_quotes,
       count(DISTINCT quote_value) AS n_values, min(quote_value) AS min_value, max(quote_value) AS max_value
FROM usable_quotes
GROUP BY ALL
HAVING count(*) > 1
