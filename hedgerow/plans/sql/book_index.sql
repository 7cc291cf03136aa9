-- The levels of each book's index, with the duration of its previous row and the return since.
SELECT book_id, trade_date, px AS mbs_px, mod_dur, lag(mod_dur) OVER days AS lag_mod_dur,
       px / nullif(lag(px) OVER days, 0) - 1 AS mbs_rtn
FROM books JOIN index_levels USING (index_code)
WINDOW days AS (PARTITION BY book_id ORDER BY trade_date)
