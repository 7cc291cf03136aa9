-- Mean convexity beside mean absolute exposure.
SELECT book_id, contract, count(*) AS n_days, min(trade_date) AS first_date, max(trade_date) AS last_date, mean_cnvx,
       avg(abs(duration_exposure)) AS mean_abs_exposure
FROM constant_basis_return
JOIN (SELECT contract, avg(ctd_cnvx) AS mean_cnvx FROM futures_levels GROUP BY ALL) USING (contract)
WHERE complete
GROUP BY ALL
