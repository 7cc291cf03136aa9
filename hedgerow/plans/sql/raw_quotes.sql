-- Every row of the four feeds, with the reason why it is unusable, if it is.
WITH sent AS (
    SELECT 'futures_prices' AS feed, quote_id, quote_ts, ticker, 'PX_LAST' AS field_name, px_last AS quote_value,
           received_at
    FROM futures_prices
    UNION ALL SELECT 'futures_risk', quote_id, quote_ts, ticker, field_name, field_value, received_at FROM futures_risk
    UNION ALL SELECT 'index_quotes', quote_id, quote_ts, ticker, 'PX_LAST', field_value, received_at FROM index_quotes
    UNION ALL SELECT 'aux_quotes', quote_id, quote_ts, ticker, 'PX_LAST', field_value, received_at FROM aux_quotes
)
SELECT *, split_part(ticker, ' ', 1) AS ticker_root, quote_ts::DATE AS trade_date,
       CASE WHEN quote_ts IS NULL THEN 'no_time'
            WHEN coalesce(ticker_root, '') = '' THEN 'no_root'
            WHEN field_name IS NULL THEN 'no_field'
            WHEN quote_value IS NULL OR isnan(quote_value) THEN 'no_value'
            WHEN isinf(quote_value) THEN 'infinite_value' END AS reason
FROM sent
