-- The return of that hedge, with the index return taken between its rows.
SELECT book_id, trade_date, contract,
       mbs_px / nullif(lag(mbs_px) OVER (PARTITION BY book_id ORDER BY trade_date), 0) - 1 AS mbs_rtn,
       rtn AS tsy_rtn, mbs_rtn * mbs_weight - tsy_rtn * tsy_weight AS basis_rtn
FROM selected_hedge_weights
LEFT JOIN (SELECT book_id, trade_date, mbs_px FROM book_index) USING (book_id, trade_date)
LEFT JOIN panel_returns USING (book_id, trade_date, contract)
