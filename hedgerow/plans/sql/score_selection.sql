-- The contract with the lowest ratio score at each span, 0 being unsmoothed.
WITH scores AS (
    SELECT book_id, 0 AS span, trade_date, contract, score FROM ratio_score
    UNION ALL SELECT book_id, span, trade_date, contract, score FROM smoothed_score
), tied AS (
    SELECT * FROM scores QUALIFY score <= min(score) OVER (PARTITION BY book_id, span, trade_date) + 1e-9
)
SELECT * FROM tied QUALIFY contract = min(contract) OVER (PARTITION BY book_id, span, trade_date)
