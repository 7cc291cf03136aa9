-- Every contract's weights from the previous day's durations, where each leg has at least 1%.
SELECT book_id, trade_date, contract, coalesce(least(w, 1 - w) >= 0.01 - 1e-12, false) AS feasible,
       CASE WHEN feasible THEN w END AS mbs_weight, 1 - mbs_weight AS tsy_weight
FROM (
    SELECT *, lag_ctd_dur / nullif(lag_ctd_dur + lag_mod_dur, 0) AS w
    FROM lagged_durations JOIN book_index USING (book_id, trade_date)
    WHERE lag_mod_dur IS NOT NULL
)
