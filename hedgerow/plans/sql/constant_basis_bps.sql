-- The spread of each fixed hedge at lagged weights.
SELECT book_id, contract, trade_date, mbs_bps, tsy_bps, mbs_bps * lag_mbs_weight - tsy_bps * lag_tsy_weight AS spread
FROM hedge_weights JOIN panel_legs USING (book_id, contract, trade_date)
