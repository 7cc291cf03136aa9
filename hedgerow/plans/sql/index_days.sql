-- Each index's days with any of level, duration and spread.
SELECT left(ticker_root, length(ticker_root) - length(ending)) AS index_code, trade_date,
       max(quote_value) FILTER (ending = 'TRUU') AS px,
       max(quote_value) FILTER (ending = 'MD') AS mod_dur,
       max(quote_value) FILTER (ending = 'OAS') AS oas
FROM clean_quotes JOIN (VALUES ('TRUU'), ('MD'), ('OAS')) endings(ending) ON ends_with(ticker_root, ending)
WHERE feed = 'index_quotes' AND ticker_root <> ending
GROUP BY ALL
