-- The 10/100 crossover after each contract's last price.
WITH histories AS (
    SELECT ticker_root AS contract, max(trade_date) AS last_date, list(quote_value ORDER BY trade_date) AS prices
    FROM clean_quotes
    WHERE feed = 'futures_prices'
    GROUP BY ALL
)
SELECT contract, len(prices) AS n_days, last_date, prices[-1] AS px,
       list_reduce(prices, lambda mean, price: mean + 2 / 11 * (price - mean)) AS short_mean,
       list_reduce(prices, lambda mean, price: mean + 2 / 101 * (price - mean)) AS long_mean,
       (short_mean - long_mean) / nullif(px, 0) AS signal, sign(signal)::INT AS next_position
FROM histories
