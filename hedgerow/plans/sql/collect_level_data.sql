-- The series in the two level tables.
SELECT 'futures_levels' AS table_name, contract AS series, count(*) AS n_rows,
       count(*) FILTER (ctd_dur IS NULL OR ctd_cnvx IS NULL) AS n_incomplete,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM futures_levels
GROUP BY contract
UNION ALL
SELECT 'index_levels', index_code, count(*), 0, min(trade_date), max(trade_date) FROM index_levels GROUP BY index_code
