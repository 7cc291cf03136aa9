-- The mean lagged signal of the grid.
SELECT contract, trade_date, avg(lag_signal) AS trend FROM trend_grid GROUP BY ALL
