-- The return of every rule's hedge at lagged weights.
SELECT book_id, hedge_rule, trade_date, contract, mbs_weight, tsy_weight,
       mbs_weight * mbs_rtn - tsy_weight * rtn AS basis_rtn
FROM duration_tracking
JOIN lagged_weights USING (book_id, trade_date, contract)
JOIN panel_returns USING (book_id, trade_date, contract)
JOIN book_index USING (book_id, trade_date)
WHERE basis_rtn IS NOT NULL
