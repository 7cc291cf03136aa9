-- The ratio scores smoothed from one finite score to the next, then carried over the days between.
WITH RECURSIVE calendar AS MATERIALIZED (
    SELECT DISTINCT book_id, trade_date, dense_rank() OVER (PARTITION BY book_id ORDER BY trade_date) AS day_number
    FROM ratio_score
), finite AS MATERIALIZED (
    SELECT book_id, contract, day_number, score,
           row_number() OVER (PARTITION BY book_id, contract ORDER BY day_number) AS step
    FROM ratio_score JOIN calendar USING (book_id, trade_date)
    WHERE isfinite(score)
), means AS (
    SELECT book_id, contract, day_number, step, unnest([5, 20, 60, 120, 250]) AS span, score FROM finite WHERE step = 1
    UNION ALL
    SELECT book_id, contract, day_number, step, span, (w * mean + a * score) / (w + a)
    FROM (
        SELECT f.*, span, m.score AS mean, 2 / (span + 1) AS a, (1 - a) ** (f.day_number - m.day_number) AS w
        FROM means m JOIN finite f ON f.book_id = m.book_id AND f.contract = m.contract AND f.step = m.step + 1
    )
), carried AS (
    SELECT book_id, span, contract, score, unnest(range(day_number, coalesce(next_day, n_days + 1))) AS day_number
    FROM (SELECT *, lead(day_number) OVER (PARTITION BY book_id, span, contract ORDER BY step) AS next_day FROM means)
    JOIN (SELECT book_id, count(*) AS n_days FROM calendar GROUP BY ALL) USING (book_id)
)
SELECT book_id, span, contract, trade_date, score FROM carried JOIN calendar USING (book_id, day_number)
