-- Duration-neutral weights where each leg has at least 10%, and the duration they leave.
WITH solved AS (
    SELECT *, ctd_dur / nullif(ctd_dur + mod_dur, 0) AS w, coalesce(least(w, 1 - w) >= 0.1 - 1e-12, false) AS feasible
    FROM level_legs
)
SELECT * EXCLUDE (w), CASE WHEN feasible THEN w END AS mbs_weight, 1 - mbs_weight AS tsy_weight,
       lag(mbs_weight) OVER days AS lag_mbs_weight, lag(tsy_weight) OVER days AS lag_tsy_weight,
       lag_mbs_weight * mod_dur - lag_tsy_weight * ctd_dur AS duration_exposure,
       mbs_weight * mod_dur - tsy_weight * ctd_dur AS duration_check
FROM solved
WINDOW days AS (PARTITION BY book_id, contract ORDER BY trade_date)
