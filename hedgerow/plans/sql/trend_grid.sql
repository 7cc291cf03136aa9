-- The deviation-scaled crossover at four span pairs, with the moments computed row by row.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT contract, trade_date, px, row_number() OVER (PARTITION BY contract ORDER BY trade_date) AS step
    FROM futures_levels
), moments AS (
    SELECT contract, step, short_window, 2 / (4 * short_window + 1) AS a,
           px AS short_mean, px AS long_mean, 0::DOUBLE AS scatter, 1::DOUBLE AS squared_weights
    FROM (SELECT *, unnest([8, 16, 32, 64]) AS short_window FROM numbered WHERE step = 1)
    UNION ALL
    SELECT n.contract, n.step, short_window, a,
           short_mean + 2 / (short_window + 1) * (px - short_mean), long_mean + a * (px - long_mean),
           (1 - a) * (scatter + a * (px - long_mean) ** 2), (1 - a) ** 2 * squared_weights + a ** 2
    FROM moments m JOIN numbered n ON n.contract = m.contract AND n.step = m.step + 1
), signals AS (
    SELECT contract, short_window, trade_date, 4 * short_window AS long_window, px,
           CASE WHEN scatter > 0 THEN (short_mean - long_mean) / sqrt(scatter / (1 - squared_weights)) END AS signal,
           lag(signal) OVER (PARTITION BY contract, short_window ORDER BY step) AS lag_signal
    FROM moments JOIN numbered USING (contract, step)
)
SELECT * FROM signals WHERE signal IS NOT NULL AND lag_signal IS NOT NULL
