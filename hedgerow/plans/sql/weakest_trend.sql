-- The contract with the lowest trend.
WITH tied AS (
    SELECT book_id, trade_date, contract, trend, rtn, ctd_dur
    FROM panel_returns JOIN ensemble_trend USING (contract, trade_date) JOIN futures_levels USING (contract, trade_date)
    WHERE rtn IS NOT NULL AND ctd_dur IS NOT NULL
    QUALIFY trend <= min(trend) OVER (PARTITION BY book_id, trade_date) + 1e-9
)
SELECT * FROM tied QUALIFY contract = min(contract) OVER (PARTITION BY book_id, trade_date)
