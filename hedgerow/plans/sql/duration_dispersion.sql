-- The standard deviation of each hedge's duration and of the index's.
SELECT book_id, series, count(duration) AS n_days, stddev_samp(duration) AS dur_std
FROM (
    SELECT book_id, hedge_rule AS series, ctd_dur AS duration
    FROM duration_tracking WHERE hedge_rule NOT IN ('trend', 'logistic')
    UNION ALL SELECT book_id, 'index', mod_dur FROM duration_tracking WHERE hedge_rule = 'match'
)
GROUP BY ALL
