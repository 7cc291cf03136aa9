-- The stretches between switches, with their weekdays counted one by one.
WITH switches AS (
    SELECT book_id, span, trade_date AS end_date, contract AS next_contract,
           lag(contract) OVER (PARTITION BY book_id, span ORDER BY trade_date) AS held_contract
    FROM score_selection
    QUALIFY contract <> held_contract
), holdings AS (
    SELECT *, lag(end_date) OVER (PARTITION BY book_id, span ORDER BY end_date) AS start_date FROM switches
)
SELECT book_id, span, end_date, start_date, held_contract, next_contract,
       (count(*) FILTER (isodow(held_day) <= 5))::INT AS held_days
FROM (SELECT *, unnest(range(start_date, end_date, INTERVAL 1 DAY)) AS held_day FROM holdings)
GROUP BY ALL
