-- Volume, rejects and delays per feed and day of arrival.
SELECT feed, received_at::DATE AS arrival_date, count(*) AS n_rows, count(reason) AS n_rejected,
       count(*) FILTER (reason IS NULL AND received_at > quote_ts + INTERVAL 48 HOUR) AS n_late,
       (max(received_at::DATE - trade_date) FILTER (reason IS NULL))::INT AS max_delay_days
FROM raw_quotes
GROUP BY ALL
