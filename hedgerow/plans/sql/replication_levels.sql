-- The three levels of the replication as one long table.
SELECT book_id, trade_date, unnest(['Benchmark', 'AvgWeight', 'EqualVolRisk']) AS series,
       unnest([benchmark_level, avg_weight, equal_vol_risk]) AS level
FROM trend_replication
