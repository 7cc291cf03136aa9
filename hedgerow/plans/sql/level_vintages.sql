-- The futures levels from all quotes ('new') and from those received before December 2024 ('old').
WITH known AS (
    SELECT 'new' AS vintage, * FROM usable_quotes
    UNION ALL SELECT 'old', * FROM usable_quotes WHERE received_at < TIMESTAMP '2024-12-01'
)
SELECT vintage, ticker_root AS contract, trade_date,
       last(quote_value ORDER BY quote_ts, quote_id) FILTER (feed = 'futures_prices') AS px,
       last(quote_value ORDER BY quote_ts, quote_id) FILTER (field_name = 'CONVENTIONAL_CTD_FORWARD_FRSK') AS ctd_dur,
       last(quote_value ORDER BY quote_ts, quote_id) FILTER (field_name = 'FUT_EQV_CNVX_NOTL') AS ctd_cnvx
FROM known
WHERE ticker_root IN (SELECT contract FROM book_contracts)
GROUP BY ALL
HAVING px IS NOT NULL AND (ctd_dur IS NOT NULL OR ctd_cnvx IS NOT NULL)
