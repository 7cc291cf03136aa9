-- Each month's best span on all earlier days, and its return in that month.
WITH kept AS (
    SELECT book_id, replace(hedge_rule, 'ratio_', '')::INT AS span, trade_date, basis_rtn
    FROM rule_basis
    WHERE starts_with(hedge_rule, 'ratio_')
    QUALIFY count(*) OVER (PARTITION BY book_id, trade_date) = 6
), months AS (
    SELECT book_id, span, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_days,
           product(1 + basis_rtn) - 1 AS month_rtn
    FROM kept
    GROUP BY ALL
), trained AS (
    SELECT book_id, month_start, span, count(*) AS n_train,
           CASE WHEN min(basis_rtn) < max(basis_rtn)
                THEN avg(basis_rtn) / stddev_samp(basis_rtn) * sqrt(252) END AS train_sharpe,
           n_days, month_rtn
    FROM months JOIN kept USING (book_id, span)
    WHERE trade_date < month_start
    GROUP BY ALL
    HAVING count(*) >= 60
), tied AS (
    SELECT * FROM trained QUALIFY train_sharpe >= max(train_sharpe) OVER (PARTITION BY book_id, month_start) - 1e-9
)
SELECT * FROM tied QUALIFY span = max(span) OVER (PARTITION BY book_id, month_start)
