-- The matched duration, once for every contract that the book ever chose.
SELECT book_id, trade_date, ever.contract, ever.contract = m.contract AS chosen,
       CASE WHEN chosen THEN ctd_dur END AS hedge_dur, mod_dur
FROM lagged_duration_match m JOIN (SELECT DISTINCT book_id, contract FROM lagged_duration_match) ever USING (book_id)
