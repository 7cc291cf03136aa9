-- Each day's matched contract with its weights.
SELECT book_id, trade_date, contract, contract <> lag_contract AS switched, mbs_weight, tsy_weight
FROM matched_contract LEFT JOIN hedge_weights USING (book_id, trade_date, contract)
