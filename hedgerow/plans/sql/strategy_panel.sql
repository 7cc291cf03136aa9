-- All basis and trend strategies under their labels.
SELECT book_id, 'MBS Basis: ' || strategy AS strategy, trade_date, 'basis' AS family, spread AS signal_bps
FROM cumulative_spread
UNION ALL
SELECT book_id,
       'Trend: ' || contract || IF(contract IN ('AvgWeight', 'EqualVolRisk', 'Benchmark'), ' (contract)', ''),
       trade_date, 'trend', signal_bps
FROM book_contracts JOIN crossover_signal USING (contract)
UNION ALL
SELECT book_id, 'Trend: ' || series, trade_date, 'trend',
       CASE series WHEN 'Benchmark'
            THEN level - lag(level) OVER (PARTITION BY book_id, series ORDER BY trade_date) ELSE level END
FROM replication_levels
