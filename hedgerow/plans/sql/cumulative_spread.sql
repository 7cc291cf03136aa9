-- Running sums of the fixed and the adaptive spreads.
SELECT *, sum(spread) OVER (PARTITION BY book_id, strategy ORDER BY trade_date) AS cum_spread
FROM (
    SELECT book_id, contract || IF(contract = 'Adaptive', ' (contract)', '') AS strategy, trade_date, contract, spread
    FROM constant_basis_bps
    UNION ALL SELECT book_id, 'Adaptive', trade_date, contract, spread FROM adaptive_basis
)
