-- The grid before and after the December 2024 delivery. A day has four rows once two earlier prices differ.
WITH old_levels AS (
    SELECT contract, trade_date, px, min(px) OVER earlier < max(px) OVER earlier AS in_grid
    FROM level_vintages
    WHERE vintage = 'old'
    WINDOW earlier AS (PARTITION BY contract ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), changes AS (
    SELECT contract, 4 * count(*) FILTER (in_grid) AS rows_before,
           min(trade_date) FILTER (n.px IS DISTINCT FROM o.px) AS first_changed_date
    FROM futures_levels n LEFT JOIN old_levels o USING (contract, trade_date)
    GROUP BY ALL
)
SELECT contract, rows_before, count(*) AS rows_after, first_changed_date, last_date,
       avg(signal) FILTER (trade_date = last_date) AS last_signal
FROM (SELECT *, max(trade_date) OVER (PARTITION BY contract) AS last_date FROM trend_grid) JOIN changes USING (contract)
GROUP BY ALL
