"""Detect daily prices that pass validation but are probably wrong. Anomalies are reported, never modified."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lag, lead

from hedgerow.functions.series import daily_window
from hedgerow.functions.statistics import date_range
from hedgerow.operators.panels import PRICE_FIELDS
from hedgerow.operators.quotes import get_daily_closes


def detect_price_anomalies(
    price_quotes: DataFrame, spike_ratio: float = 1.5, stale_days: int = 10
) -> DataFrame:
    """Return one row per anomalous run of equal daily prices for a contract, with the first matching ``kind``.

    - 'not_positive': the price is 0 or less.
    - 'spike': the price is above both, or below both, of its nearest positive neighbours by a factor of at least
      ``spike_ratio``. The first and latest prices have neighbours on one side only, so they are compared with the
      nearest two on that side.
    - 'stale': the price is unchanged for at least ``stale_days`` quoted days.
    """
    contract_window = daily_window("contract")
    prices = get_daily_closes(price_quotes, ["ticker_root"], PRICE_FIELDS).selectExpr(
        "ticker_root AS contract", "trade_date", "px.quote_value AS px"
    )
    runs = (
        prices.withColumn("lag_px", lag("px").over(contract_window))
        .withColumn("run", expr("count_if(px <> lag_px)").over(contract_window))
        .groupBy("contract", "run")
        .agg(*date_range(), expr("count(*) AS n_days"), expr("max(px) AS px"))
    )
    run_window = Window.partitionBy("contract", col("px") > 0).orderBy("run")
    neighbours = {
        "before": coalesce(lag("px").over(run_window), lead("px", 2).over(run_window)),
        "after": coalesce(lead("px").over(run_window), lag("px", 2).over(run_window)),
    }
    is_spike = f"px >= {spike_ratio}D * greatest(before, after) OR px * {spike_ratio}D <= least(before, after)"
    kind_expr = (
        f"CASE WHEN px <= 0 THEN 'not_positive' WHEN {is_spike} THEN 'spike' "
        f"WHEN n_days >= {stale_days} THEN 'stale' END"
    )
    return (
        runs.withColumns(neighbours)
        .selectExpr(
            "contract",
            "first_date",
            "last_date",
            f"{kind_expr} AS kind",
            "n_days",
            "px",
        )
        .filter("kind IS NOT NULL")
    )
