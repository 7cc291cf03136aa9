-- Twenty bins per book and span. Edges are compared at 20 times their size, where they are exact.
WITH ranges AS (
    SELECT book_id, span, CASE WHEN min(held_days) = max(held_days) THEN 0.5::DOUBLE ELSE 0 END AS margin,
           min(held_days) - margin AS lo, max(held_days) + margin AS hi
    FROM holding_periods
    GROUP BY book_id, span
), bins AS (
    SELECT *, unnest(range(1, 21))::INT AS bin FROM ranges
)
SELECT book_id, span, bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_lo, lo + bin * (hi - lo) / 20 AS bin_hi,
       count(*) FILTER (
           20 * (held_days - lo) >= (bin - 1) * (hi - lo) AND (20 * (held_days - lo) < bin * (hi - lo) OR bin = 20)
       ) AS n_holdings
FROM bins JOIN holding_periods USING (book_id, span)
GROUP BY ALL
