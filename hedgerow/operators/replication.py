"""Trend-following portfolios of a book's contracts, and how well they replicate its benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, stddev_samp, struct

from hedgerow.functions.series import daily_window, compounded, rolling, simple_return
from hedgerow.functions.statistics import correlation, sample_std
from hedgerow.operators.blocks import expand_to_book_days
from hedgerow.operators.combine import fan_out_to_books
from hedgerow.settings import DEFAULTS, TRADING_DAYS

# Maps the replica and benchmark labels to their level columns in `trend_replication`.
LEVEL_COLUMNS = {
    "Benchmark": "benchmark_level",
    "AvgWeight": "avg_weight",
    "EqualVolRisk": "equal_vol_risk",
}
UNPIVOT_LEVELS_EXPR = f"stack({len(LEVEL_COLUMNS)}, {', '.join(f'{label!r}, {column}' for label, column in LEVEL_COLUMNS.items())})"


def sized_signals(
    crossover_signal: DataFrame, window: int = DEFAULTS.vol_window
) -> DataFrame:
    """Add ``lag_vol``, the volatility of the previous ``window`` returns, and its inverse ``inv_vol`` (null if 0)."""
    lag_vol = rolling(
        stddev_samp, "signal_rtn", daily_window("contract"), window, lag=1
    )
    return (
        crossover_signal.select(
            "contract", "trade_date", "lag_signal", "signal_bps", "signal_rtn"
        )
        .withColumn("lag_vol", lag_vol)
        .selectExpr("*", "try_divide(1, lag_vol) AS inv_vol")
    )


def inverse_vol_weights(
    book_contracts: DataFrame, sized_signals: DataFrame
) -> DataFrame:
    """Compute each position's inverse-volatility weight, normalised to sum to 1 per book and day."""
    total_inv_vol = F.sum("inv_vol").over(Window.partitionBy("book_id", "trade_date"))
    return (
        fan_out_to_books(book_contracts, sized_signals.filter("inv_vol IS NOT NULL"))
        .withColumn("weight", col("inv_vol") / total_inv_vol)
        .select(
            "book_id",
            "contract",
            "trade_date",
            "signal_rtn",
            "lag_vol",
            "inv_vol",
            "weight",
        )
    )


def trend_portfolio(
    book_contracts: DataFrame, sized_signals: DataFrame, whole_books: bool = False
) -> DataFrame:
    """Aggregate trend positions per book and day.

    ``equal_rtn``, ``trend_bps`` and ``mean_signal`` are equal-weighted. ``weighted_rtn`` applies the weights of
    `inverse_vol_weights` as a ratio of sums, so it is computed in the same aggregation; it is null until at least
    one contract has a volatility estimate. ``whole_books`` is passed to `expand_to_book_days`.
    """
    return (
        expand_to_book_days(book_contracts, sized_signals, whole_books=whole_books)
        .groupBy("book_id", "trade_date")
        .agg(
            expr("avg(signal_rtn) AS equal_rtn"),
            expr("sum(inv_vol * signal_rtn) / sum(inv_vol) AS weighted_rtn"),
            expr("avg(signal_bps) AS trend_bps"),
            expr("avg(lag_signal) AS mean_signal"),
        )
    )


def replicas(
    trend_portfolio: DataFrame, books: DataFrame, misc_series: DataFrame
) -> DataFrame:
    """Join `trend_portfolio` to the benchmark level and compound both portfolio returns into levels.

    Only days with both returns and a benchmark level are kept. Compounding follows the join, so it skips other days.
    """
    benchmarks = misc_series.selectExpr(
        "series AS benchmark_code", "trade_date", "quote_value AS benchmark_level"
    )
    book_window = daily_window("book_id")
    levels = {
        "avg_weight": compounded(col("equal_rtn"), book_window),
        "equal_vol_risk": compounded(col("weighted_rtn"), book_window),
    }
    return (
        trend_portfolio.filter("weighted_rtn IS NOT NULL")
        .join(books.select("book_id", "benchmark_code"), "book_id")
        .join(benchmarks, ["benchmark_code", "trade_date"])
        .withColumns(levels)
    )


def trend_replication(replicas: DataFrame) -> DataFrame:
    """Select the benchmark level and the compounded equal-weight and inverse-volatility replica levels."""
    return replicas.select("book_id", "trade_date", *LEVEL_COLUMNS.values())


def replication_correlation(trend_replication: DataFrame) -> DataFrame:
    """Compute the 3x3 correlation matrix of the levels per book in a single aggregation."""
    cells = [
        struct(
            expr(f"'{a}' AS series_a"),
            expr(f"'{b}' AS series_b"),
            expr("count(*) AS n_days"),
            correlation(*sorted([LEVEL_COLUMNS[a], LEVEL_COLUMNS[b]])).alias("corr"),
        )
        for a in LEVEL_COLUMNS
        for b in LEVEL_COLUMNS
    ]
    matrices = trend_replication.groupBy("book_id").agg(array(*cells).alias("cells"))
    return matrices.selectExpr("book_id", "inline(cells)")


def compute_tracking_metrics(replicas: DataFrame) -> DataFrame:
    """Compute each replica's daily return correlation and annualised tracking error against the benchmark, by year."""
    return (
        replicas.withColumn(
            "benchmark_rtn", simple_return("benchmark_level", daily_window("book_id"))
        )
        .filter("benchmark_rtn IS NOT NULL")
        .selectExpr(
            "book_id",
            "year(trade_date) AS trade_year",
            "benchmark_rtn",
            "stack(2, 'AvgWeight', equal_rtn, 'EqualVolRisk', weighted_rtn) AS (replica, replica_rtn)",
        )
        .groupBy("book_id", "replica", "trade_year")
        .agg(
            expr("count(*) AS n_days"),
            correlation("replica_rtn", "benchmark_rtn").alias("corr"),
            (sample_std("replica_rtn - benchmark_rtn") * TRADING_DAYS**0.5).alias(
                "tracking_error"
            ),
        )
    )
