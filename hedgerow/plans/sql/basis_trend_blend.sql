-- The adaptive basis plus the trend portfolio.
SELECT book_id, trade_date, spread AS basis_bps, trend_bps, spread + trend_bps AS blend_bps,
       sum(blend_bps) OVER (PARTITION BY book_id ORDER BY trade_date) AS cum_bps
FROM adaptive_basis JOIN mean_crossovers USING (book_id, trade_date)
