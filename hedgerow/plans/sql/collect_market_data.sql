-- The series in the three market tables.
SELECT table_name, series, count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
       arg_max(px, trade_date) AS last_level
FROM (
    SELECT 'misc_series' AS table_name, series, trade_date, quote_value AS px FROM misc_series
    UNION ALL SELECT 'index_series', index_code, trade_date, px FROM index_series
    UNION ALL SELECT 'futures_panel', contract, trade_date, px FROM futures_panel
)
GROUP BY ALL
