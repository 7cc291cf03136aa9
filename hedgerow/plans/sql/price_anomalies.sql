-- Runs of equal daily prices that are not positive, half as high or low again as their neighbours, or ten days long.
WITH numbered AS (
    SELECT ticker_root AS contract, trade_date, quote_value AS px,
           row_number() OVER (PARTITION BY ticker_root ORDER BY trade_date)
           - row_number() OVER (PARTITION BY ticker_root, quote_value ORDER BY trade_date) AS run
    FROM clean_quotes
    WHERE feed = 'futures_prices'
), runs AS (
    SELECT contract, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_days, px,
           coalesce(lag(px) OVER in_order, lead(px, 2) OVER in_order) AS earlier,
           coalesce(lead(px) OVER in_order, lag(px, 2) OVER in_order) AS later
    FROM numbered
    GROUP BY contract, px, run
    WINDOW in_order AS (PARTITION BY contract, px > 0 ORDER BY min(trade_date))
)
SELECT contract, first_date, last_date,
       CASE WHEN px <= 0 THEN 'not_positive'
            WHEN px >= 1.5 * greatest(earlier, later) OR 1.5 * px <= least(earlier, later) THEN 'spike'
            WHEN n_days >= 10 THEN 'stale' END AS kind,
       n_days, px
FROM runs
WHERE kind IS NOT NULL
