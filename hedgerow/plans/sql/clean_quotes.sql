-- The latest usable quote of each feed, root, field and day.
SELECT feed, ticker_root, field_name, trade_date, quote_value, quote_id
FROM usable_quotes
QUALIFY row_number() OVER (PARTITION BY feed, ticker_root, field_name, trade_date
    ORDER BY quote_ts DESC, quote_id DESC) = 1
