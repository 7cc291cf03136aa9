-- The futures panel from all quotes ('new') and from those received before October 2024 ('old').
WITH known AS (
    SELECT 'new' AS vintage, * FROM usable_quotes
    UNION ALL SELECT 'old', * FROM usable_quotes WHERE received_at < TIMESTAMP '2024-10-01'
), risk AS (
    SELECT vintage, ticker, trade_date,
           last(quote_value
               ORDER BY quote_ts, quote_id) FILTER (field_name = 'CONVENTIONAL_CTD_FORWARD_FRSK') AS ctd_dur,
           last(quote_value ORDER BY quote_ts, quote_id) FILTER (field_name = 'FUT_EQV_CNVX_NOTL') AS ctd_cnvx
    FROM known
    WHERE feed = 'futures_risk'
    GROUP BY ALL
), kept AS (
    SELECT vintage, ticker_root AS contract, trade_date, quote_value AS px, ctd_dur, ctd_cnvx
    FROM known JOIN risk USING (vintage, ticker, trade_date)
    WHERE feed = 'futures_prices' AND ctd_dur IS NOT NULL AND ctd_cnvx IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vintage, ticker_root, trade_date ORDER BY quote_ts DESC, quote_id DESC) = 1
), lagged AS (
    SELECT *, lag(px) OVER (PARTITION BY vintage, contract ORDER BY trade_date) AS lag_px FROM kept
)
SELECT * EXCLUDE (lag_px), px - lag_px AS px_diff, px / lag_px - 1 AS px_rtn, (px - lag_px) / ctd_dur AS px_bps
FROM lagged
WHERE lag_px <> 0 AND ctd_dur <> 0
