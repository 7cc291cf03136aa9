-- Each rule's results by the third of the volatility index in which its last value before the day lies.
WITH levels AS (
    SELECT series AS vol_code, trade_date, quote_value AS vol,
           3 * (rank() OVER (PARTITION BY series ORDER BY quote_value) - 1)
               // count(*) OVER (PARTITION BY series) AS third
    FROM misc_series
), kept AS (
    SELECT *, max(basis_rtn) FILTER (hedge_rule = 'match') OVER same_day AS match_rtn
    FROM rule_basis JOIN books USING (book_id)
    WINDOW same_day AS (PARTITION BY book_id, trade_date)
    QUALIFY count(*) OVER same_day = 9
)
SELECT book_id, ['low', 'mid', 'high'][third + 1] AS regime, hedge_rule, count(*) AS n_days, avg(vol) AS mean_vol,
       CASE WHEN min(basis_rtn) < max(basis_rtn) THEN avg(basis_rtn) / stddev_samp(basis_rtn) * sqrt(252) END AS sharpe,
       avg(basis_rtn - match_rtn) AS mean_excess
FROM kept ASOF JOIN levels ON kept.vol_code = levels.vol_code AND kept.trade_date > levels.trade_date
GROUP BY ALL
