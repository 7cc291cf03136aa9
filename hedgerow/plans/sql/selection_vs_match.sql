-- Each span's choice beside the duration match.
SELECT book_id, span, trade_date, s.contract, f.ctd_dur AS signal_dur, m.contract AS match_contract,
       m.ctd_dur AS match_dur, s.contract = m.contract AS same_contract
FROM score_selection s
JOIN futures_levels f USING (contract, trade_date)
JOIN lagged_duration_match m USING (book_id, trade_date)
