-- Each rule's turnover, and its Sharpe ratio before and after a cost of one basis point.
WITH trades AS (
    SELECT *, CASE WHEN contract = lag(contract) OVER days THEN abs(tsy_weight - lag(tsy_weight) OVER days)
                   ELSE tsy_weight + coalesce(lag(tsy_weight) OVER days, 0) END AS traded,
           basis_rtn - 1e-4 * traded AS net_rtn
    FROM rule_basis
    WINDOW days AS (PARTITION BY book_id, hedge_rule ORDER BY trade_date)
)
SELECT book_id, hedge_rule, count(*) AS n_days, avg(traded) * 252 AS annual_turnover,
       CASE WHEN min(basis_rtn) < max(basis_rtn)
            THEN avg(basis_rtn) / stddev(basis_rtn) * sqrt(252) END AS gross_sharpe,
       CASE WHEN min(net_rtn) < max(net_rtn) THEN avg(net_rtn) / stddev(net_rtn) * sqrt(252) END AS net_sharpe,
       sum(basis_rtn) / sum(traded) AS break_even_cost
FROM trades
GROUP BY ALL
