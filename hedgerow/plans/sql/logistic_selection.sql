-- The contract with the lowest logistic score.
WITH tied AS (
    SELECT book_id, trade_date, contract, score
    FROM logistic_score
    QUALIFY score <= min(score) OVER (PARTITION BY book_id, trade_date) + 1e-9
)
SELECT * FROM tied QUALIFY contract = min(contract) OVER (PARTITION BY book_id, trade_date)
