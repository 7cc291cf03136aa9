-- The crossover's signal and profit averaged over each book's contracts.
SELECT book_id, trade_date, avg(signal_rtn) AS equal_rtn, avg(signal_bps) AS trend_bps, avg(lag_signal) AS mean_signal
FROM book_contracts JOIN crossover_signal USING (contract)
GROUP BY ALL
