-- The squared duration gap and its logarithm.
SELECT book_id, contract, trade_date, ctd_dur, mod_dur, (ctd_dur - mod_dur) ** 2 AS gap, ln(nullif(gap, 0)) AS log_gap
FROM level_legs
WHERE ctd_dur IS NOT NULL
