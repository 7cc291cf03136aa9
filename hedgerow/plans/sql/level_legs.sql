-- Each book's contracts beside its index, on the days both level tables have.
SELECT book_id, contract, trade_date, mod_dur, ctd_dur
FROM book_contracts JOIN futures_levels USING (contract) JOIN index_levels USING (index_code, trade_date)
