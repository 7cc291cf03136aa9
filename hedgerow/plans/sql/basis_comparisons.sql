-- The trend basis and the score basis, each compounded beside the fixed contracts on the days both have.
WITH chosen AS (
    SELECT 'Trend' AS rival, book_id, trade_date, basis_rtn FROM trend_basis
    UNION ALL SELECT 'signal', book_id, trade_date, basis_rtn FROM score_basis
), returns AS (
    SELECT rival, book_id, contract || IF(contract = rival, ' (contract)', '') AS strategy, trade_date, f.basis_rtn
    FROM chosen JOIN constant_basis_return f USING (book_id, trade_date)
    UNION ALL
    SELECT rival, book_id, rival, trade_date, basis_rtn
    FROM chosen SEMI JOIN constant_basis_return USING (book_id, trade_date)
    WHERE basis_rtn IS NOT NULL
), marked AS (
    SELECT returns.*, count(*) OVER (PARTITION BY rival, book_id, trade_date) = n_contracts + 1 AS common
    FROM returns
    JOIN (SELECT book_id, count(DISTINCT contract) AS n_contracts FROM constant_basis_return GROUP BY ALL)
        USING (book_id)
)
SELECT * EXCLUDE (common), product(1 + basis_rtn) OVER own - 1 AS cum_full,
       CASE WHEN common THEN product(1 + basis_rtn) OVER shared - 1 END AS cum_common
FROM marked
WINDOW own AS (PARTITION BY rival, book_id, strategy ORDER BY trade_date),
       shared AS (PARTITION BY rival, book_id, strategy, common ORDER BY trade_date)
