-- Correlations among each book's strategies.
WITH members AS (
    SELECT DISTINCT book_id, strategy FROM strategy_panel
), pairs AS (
    SELECT book_id, a.strategy AS strategy_a, b.strategy AS strategy_b, a.signal_bps AS x, b.signal_bps AS y
    FROM strategy_panel a JOIN strategy_panel b USING (book_id, trade_date)
    WHERE x IS NOT NULL AND y IS NOT NULL
), shared AS (
    SELECT book_id, strategy_a, strategy_b, count(*) AS n,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
    FROM pairs
    GROUP BY ALL
)
SELECT book_id, strategy_a, strategy_b, coalesce(n, 0) AS n_days, corr, round_even(corr, 1) AS corr_rounded
FROM members a(book_id, strategy_a) JOIN members b(book_id, strategy_b) USING (book_id)
LEFT JOIN shared USING (book_id, strategy_a, strategy_b)
