-- Every rule run again without each contract, beside its results with the full list on the same days.
WITH scores AS (
    SELECT book_id, 'match' AS hedge_rule, trade_date, contract, (lag_ctd_dur - lag_mod_dur) ** 2 AS score
    FROM lagged_durations JOIN book_index USING (book_id, trade_date)
    UNION ALL
    SELECT book_id, 'trend', trade_date, contract, trend
    FROM panel_returns JOIN ensemble_trend USING (contract, trade_date) JOIN futures_levels USING (contract, trade_date)
    WHERE rtn IS NOT NULL AND ctd_dur IS NOT NULL
    UNION ALL SELECT book_id, 'logistic', trade_date, contract, score FROM logistic_score
    UNION ALL SELECT book_id, 'ratio_0', trade_date, contract, score FROM ratio_score
    UNION ALL SELECT book_id, 'ratio_' || span, trade_date, contract, score FROM smoothed_score
), barred AS (
    SELECT book_id, contract AS barred_contract FROM book_contracts SEMI JOIN futures_levels USING (contract)
), tied AS (
    SELECT * FROM scores JOIN barred USING (book_id)
    WHERE contract <> barred_contract
    QUALIFY score <= min(score) OVER (PARTITION BY book_id, barred_contract, hedge_rule, trade_date) + 1e-9
), priced AS (
    SELECT book_id, barred_contract, hedge_rule, trade_date, contract AS choice,
           mbs_weight * mbs_rtn - tsy_weight * rtn AS new_rtn
    FROM (SELECT book_id, barred_contract, hedge_rule, trade_date, min(contract) AS contract FROM tied GROUP BY ALL)
    JOIN lagged_weights USING (book_id, trade_date, contract)
    JOIN panel_returns USING (book_id, trade_date, contract)
    JOIN book_index USING (book_id, trade_date)
    WHERE quoted AND new_rtn IS NOT NULL
)
SELECT book_id, barred_contract, hedge_rule, count(*) AS n_days, count(*) FILTER (choice <> contract) AS n_changed,
       IF(min(basis_rtn) < max(basis_rtn), avg(basis_rtn) / stddev_samp(basis_rtn) * sqrt(252), NULL) AS sharpe_full,
       IF(min(new_rtn) < max(new_rtn), avg(new_rtn) / stddev_samp(new_rtn) * sqrt(252), NULL) AS sharpe_barred
FROM priced JOIN rule_basis USING (book_id, hedge_rule, trade_date)
GROUP BY ALL
