-- Yearly correlation and tracking error of the replicas' daily returns.
WITH returns AS (
    SELECT *, benchmark_level / nullif(lag(benchmark_level) OVER (PARTITION BY book_id
        ORDER BY trade_date), 0) - 1 AS target
    FROM replica_returns
), pairs AS (
    SELECT book_id, year(trade_date)::INT AS trade_year, target,
           unnest(['AvgWeight', 'EqualVolRisk']) AS replica, unnest([equal_rtn, weighted_rtn]) AS rtn
    FROM returns
    WHERE target IS NOT NULL
)
SELECT book_id, replica, trade_year, count(*) AS n_days,
       CASE WHEN min(rtn) < max(rtn) AND min(target) < max(target) THEN corr(rtn, target) END AS corr,
       stddev_samp(rtn - target) * sqrt(252) AS tracking_error
FROM pairs
GROUP BY ALL
