-- The record of the crossover rule per contract and span pair.
SELECT contract, short_window, long_window, count(*) AS n_days,
       CASE WHEN min(signal_rtn) < max(signal_rtn)
            THEN avg(signal_rtn) / stddev_samp(signal_rtn) * sqrt(252) END AS sharpe,
       sum(signal_bps) AS total_bps, count(*) FILTER (sign(lag_signal) <> sign(earlier_signal)) AS n_flips
FROM (SELECT *, lag(lag_signal) OVER (PARTITION BY contract, short_window ORDER BY trade_date) AS earlier_signal
      FROM crossovers)
GROUP BY ALL
