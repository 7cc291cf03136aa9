-- Each book's closest duration per day, from the two duration feeds alone.
WITH tied AS (
    SELECT book_id, f.trade_date, contract, f.quote_value AS ctd_dur, i.quote_value AS mod_dur
    FROM book_contracts
    JOIN clean_quotes f ON f.field_name = 'CONVENTIONAL_CTD_FORWARD_FRSK' AND f.ticker_root = contract
    JOIN clean_quotes i ON i.feed = 'index_quotes' AND i.ticker_root = index_code || 'MD'
        AND i.trade_date = f.trade_date
    QUALIFY (ctd_dur - mod_dur) ** 2 <= min((ctd_dur - mod_dur) ** 2) OVER (PARTITION BY book_id, f.trade_date) + 1e-9
)
SELECT *, ctd_dur / nullif(ctd_dur + mod_dur, 0) AS mbs_weight, 1 - mbs_weight AS tsy_weight
FROM tied
QUALIFY contract = min(contract) OVER (PARTITION BY book_id, trade_date)
