-- Each contract's duration on the previous day of its book's futures calendar.
SELECT c.book_id, b.contract, c.trade_date, f.ctd_dur AS lag_ctd_dur
FROM futures_calendar c
JOIN book_contracts b USING (book_id)
JOIN futures_levels f ON f.contract = b.contract AND f.trade_date = c.prev_date
WHERE f.ctd_dur IS NOT NULL
