-- Each rule's edge over duration matching, across books.
WITH edges AS (
    SELECT r.hedge_rule, r.sharpe - m.sharpe AS edge
    FROM hedge_rule_league r JOIN hedge_rule_league m USING (book_id)
    WHERE m.hedge_rule = 'match' AND r.hedge_rule <> 'match' AND edge IS NOT NULL
)
SELECT hedge_rule, count(*) AS n_books, count(*) FILTER (edge > 1e-9) AS n_wins,
       count(*) FILTER (edge < -1e-9) AS n_losses,
       n_wins / n_books AS win_rate, avg(edge) AS mean_edge, median(edge) AS median_edge
FROM edges
GROUP BY hedge_rule
