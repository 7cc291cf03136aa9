-- The daily values of the auxiliary feed.
SELECT ticker_root AS series, trade_date, quote_value FROM clean_quotes WHERE feed = 'aux_quotes'
