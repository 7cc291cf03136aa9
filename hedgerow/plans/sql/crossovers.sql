-- The price-scaled crossover at five span pairs, with the means computed row by row.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY contract ORDER BY trade_date) AS step FROM futures_panel
), means AS (
    SELECT contract, step, unnest([10, 8, 16, 32, 64]) AS short_window, unnest([100, 32, 64, 128, 256]) AS long_window,
           px AS short_mean, px AS long_mean
    FROM numbered
    WHERE step = 1
    UNION ALL
    SELECT n.contract, n.step, short_window, long_window,
           short_mean + 2 / (short_window + 1) * (px - short_mean), long_mean + 2 / (long_window + 1) * (px - long_mean)
    FROM means m JOIN numbered n ON n.contract = m.contract AND n.step = m.step + 1
), signals AS (
    SELECT *, (short_mean - long_mean) / nullif(px, 0) AS signal,
           lag(signal) OVER (PARTITION BY contract, short_window ORDER BY step) AS lag_signal
    FROM means JOIN numbered USING (contract, step)
)
SELECT short_window, long_window, contract, trade_date, px, short_mean, long_mean, signal, lag_signal,
       sign(lag_signal) * px_bps AS signal_bps, sign(lag_signal) * px_rtn AS signal_rtn
FROM signals
WHERE signal IS NOT NULL AND lag_signal IS NOT NULL
