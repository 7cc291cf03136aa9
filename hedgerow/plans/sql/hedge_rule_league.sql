-- The nine rules placed by Sharpe ratio on their common days.
WITH kept AS (
    SELECT * FROM rule_basis QUALIFY count(*) OVER (PARTITION BY book_id, trade_date) = 9
), results AS (
    SELECT book_id, hedge_rule, count(*) AS n_days,
           CASE WHEN min(basis_rtn) < max(basis_rtn)
                THEN avg(basis_rtn) / stddev_samp(basis_rtn) * sqrt(252) END AS sharpe,
           product(1 + basis_rtn) - 1 AS total_rtn, count(*) FILTER (contract <> lag_contract) AS n_switches
    FROM (SELECT *, lag(contract) OVER (PARTITION BY book_id, hedge_rule ORDER BY trade_date) AS lag_contract FROM kept)
    GROUP BY ALL
)
SELECT *, CASE WHEN sharpe IS NOT NULL THEN 1 + (
              SELECT count(*)::INT
              FROM results rival WHERE rival.book_id = own.book_id AND rival.sharpe > own.sharpe + 1e-9
          ) END AS place
FROM results own
