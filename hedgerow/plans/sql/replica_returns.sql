-- The days with a benchmark level, an equal-weight return and an inverse-volatility return.
SELECT book_id, c.trade_date, quote_value AS benchmark_level, equal_rtn, weighted_rtn
FROM mean_crossovers c
JOIN (SELECT book_id, trade_date, sum(weight * signal_rtn) AS weighted_rtn FROM inverse_vol_weights GROUP BY ALL)
    USING (book_id, trade_date)
JOIN books USING (book_id)
JOIN misc_series m ON m.series = benchmark_code AND m.trade_date = c.trade_date
