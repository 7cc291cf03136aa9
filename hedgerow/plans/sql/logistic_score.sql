-- The trend weighted logistically by the gap on the book's previous scoring day.
WITH scoring_days AS (
    SELECT *, lag(trade_date) OVER (PARTITION BY book_id ORDER BY trade_date) AS prev_date
    FROM (SELECT DISTINCT book_id, trade_date FROM level_legs)
)
SELECT d.book_id, g.contract, d.trade_date, trend, gap AS lag_gap, sqrt(gap) AS lag_abs_gap,
       trend / (1 + exp(-gap)) AS score
FROM scoring_days d
JOIN duration_gap g ON g.book_id = d.book_id AND g.trade_date = d.prev_date
JOIN ensemble_trend t ON t.contract = g.contract AND t.trade_date = d.trade_date
