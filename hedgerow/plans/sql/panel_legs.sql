-- Each book's contracts beside its index, on the days both panels have.
SELECT book_id, contract, trade_date, mod_dur, ctd_dur, i.px_bps AS mbs_bps, f.px_bps AS tsy_bps
FROM book_contracts JOIN futures_panel f USING (contract) JOIN index_series i USING (index_code, trade_date)
