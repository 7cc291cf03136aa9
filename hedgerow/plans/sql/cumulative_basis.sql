-- Complete fixed-contract returns, compounded over the full and the common sample.
WITH marked AS (
    SELECT *, count(DISTINCT contract) OVER (PARTITION BY book_id) AS n_contracts,
           count(*) OVER (PARTITION BY book_id, trade_date) = n_contracts AS common
    FROM constant_basis_return
    WHERE complete
)
SELECT book_id, contract, trade_date, product(1 + basis_rtn) OVER own - 1 AS cum_full,
       CASE WHEN common THEN product(1 + basis_rtn) OVER shared - 1 END AS cum_common
FROM marked
WINDOW own AS (PARTITION BY book_id, contract ORDER BY trade_date),
       shared AS (PARTITION BY book_id, contract, common ORDER BY trade_date)
