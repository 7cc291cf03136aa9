-- Index days with all three values and all three changes.
SELECT * EXCLUDE (lag_px), px - lag_px AS px_diff, px / lag_px - 1 AS px_rtn, (px - lag_px) / mod_dur AS px_bps
FROM (SELECT *, lag(px) OVER (PARTITION BY index_code ORDER BY trade_date) AS lag_px FROM index_days)
WHERE px IS NOT NULL AND oas IS NOT NULL AND lag_px <> 0 AND mod_dur <> 0
