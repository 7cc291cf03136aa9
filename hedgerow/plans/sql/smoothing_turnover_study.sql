-- Holdings and duration dispersion per span.
SELECT d.book_id, span, d.n_days, count(held_days) AS n_holdings, avg(held_days) AS mean_days,
       round_even(avg(held_days), 0)::INT AS rounded_days, dur_std
FROM (SELECT book_id, span, count(*) AS n_days FROM score_selection GROUP BY ALL) d
LEFT JOIN holding_periods USING (book_id, span)
LEFT JOIN duration_dispersion s ON s.book_id = d.book_id AND s.series = 'ratio_' || span
GROUP BY d.book_id, span, d.n_days, dur_std
