-- Each basis strategy's deepest and latest fall from its best running profit.
WITH falls AS (
    SELECT *,
           greatest(0, max(cum_spread) OVER (PARTITION BY book_id, strategy ORDER BY trade_date)) - cum_spread AS fall
    FROM cumulative_spread
)
SELECT book_id, strategy, arg_max(cum_spread, trade_date) AS total_spread, max(fall) AS max_drawdown,
       min(trade_date) FILTER (fall > 0 AND fall >= deepest - 1e-12) AS trough_date,
       arg_max(fall, trade_date) AS last_drawdown
FROM (SELECT *, max(fall) OVER (PARTITION BY book_id, strategy) AS deepest FROM falls)
GROUP BY ALL
