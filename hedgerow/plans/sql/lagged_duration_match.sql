-- The best match of the previous day's durations, if it is quoted today.
WITH tied AS (
    SELECT book_id, trade_date, contract, mod_dur, (lag_ctd_dur - lag_mod_dur) ** 2 AS mse
    FROM lagged_durations JOIN book_index USING (book_id, trade_date)
    QUALIFY mse <= min(mse) OVER (PARTITION BY book_id, trade_date) + 1e-9
)
SELECT book_id, trade_date, contract, ctd_dur, mod_dur
FROM (SELECT book_id, trade_date, mod_dur, min(contract) AS contract FROM tied GROUP BY ALL)
JOIN futures_levels USING (contract, trade_date)
