-- Each listed contract's days with a duration.
SELECT contract, count(*) AS n_days, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM futures_levels
WHERE ctd_dur IS NOT NULL
GROUP BY ALL
