-- The adaptive basis at same-day and at lagged weights.
SELECT book_id, count(*) AS n_days,
       CASE WHEN min(a.spread) < max(a.spread)
            THEN avg(a.spread) / stddev_samp(a.spread) * sqrt(252) END AS sharpe_same_day,
       CASE WHEN min(c.spread) < max(c.spread)
            THEN avg(c.spread) / stddev_samp(c.spread) * sqrt(252) END AS sharpe_lagged,
       sum(a.spread - c.spread) AS total_gain, max(abs(a.spread - c.spread)) AS max_abs_diff
FROM adaptive_basis a JOIN constant_basis_bps c USING (book_id, contract, trade_date)
GROUP BY ALL
