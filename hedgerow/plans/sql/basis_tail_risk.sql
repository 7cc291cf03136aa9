-- Each rule's third largest and mean of the three largest losses in the 250 rows before a day, and the breaches.
WITH tails AS (
    SELECT book_id, hedge_rule, trade_date, -basis_rtn AS loss, max(-basis_rtn, 3) OVER past AS worst
    FROM rule_basis
    WINDOW past AS (PARTITION BY book_id, hedge_rule ORDER BY trade_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER past = 250
)
SELECT * EXCLUDE (worst), worst[3] AS value_at_risk, list_avg(worst) AS shortfall, loss - worst[3] > 1e-9 AS breach,
       count(*) FILTER (loss - worst[3] > 1e-9)
           OVER (PARTITION BY book_id, hedge_rule ORDER BY trade_date ROWS 249 PRECEDING) AS n_breaches
FROM tails
