-- A falling trend over the gap, or any other trend times it.
SELECT book_id, contract, trade_date, trend, lag_gap,
       CASE WHEN trend < 0 THEN coalesce(trend / nullif(lag_gap, 0), '-inf'::DOUBLE) ELSE trend * lag_gap END AS score
FROM logistic_score
