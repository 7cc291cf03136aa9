-- The spread of holding the previous day's match at same-day weights.
SELECT book_id, trade_date, contract, mbs_weight, tsy_weight, mbs_weight * mbs_bps - tsy_weight * tsy_bps AS spread
FROM (SELECT book_id, trade_date, lag_contract AS contract FROM matched_contract)
JOIN hedge_weights USING (book_id, contract, trade_date)
JOIN panel_legs USING (book_id, contract, trade_date)
