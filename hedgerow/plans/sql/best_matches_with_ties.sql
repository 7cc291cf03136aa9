-- Every contract that shares a day's closest duration.
SELECT *, count(*) OVER (PARTITION BY book_id, trade_date) AS n_tied
FROM (
    SELECT book_id, trade_date, contract, (mod_dur - ctd_dur) ** 2 AS mse
    FROM panel_legs
    QUALIFY mse <= min(mse) OVER (PARTITION BY book_id, trade_date) + 1e-9
)
