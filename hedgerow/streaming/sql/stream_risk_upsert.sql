-- The counting duration and convexity quote of each contract and day.
SELECT ticker_root AS contract, trade_date, d.quote_value AS ctd_dur, d.quote_id AS dur_quote_id,
       c.quote_value AS ctd_cnvx, c.quote_id AS cnvx_quote_id
FROM (SELECT * FROM clean_quotes WHERE field_name = 'CONVENTIONAL_CTD_FORWARD_FRSK') d
FULL JOIN (SELECT * FROM clean_quotes WHERE field_name = 'FUT_EQV_CNVX_NOTL') c USING (ticker_root, trade_date)
