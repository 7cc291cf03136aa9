-- The same-day durations behind every rule's choice.
WITH choices AS (
    SELECT book_id, 'match' AS hedge_rule, trade_date, contract FROM lagged_duration_match
    UNION ALL SELECT book_id, 'trend', trade_date, contract FROM weakest_trend
    UNION ALL SELECT book_id, 'logistic', trade_date, contract FROM logistic_selection
    UNION ALL SELECT book_id, 'ratio_' || span, trade_date, contract FROM score_selection
)
SELECT choices.*, ctd_dur, mod_dur FROM choices JOIN level_legs USING (book_id, contract, trade_date)
