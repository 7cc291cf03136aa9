"""Jobs that compute trend signals and backtest trend-following strategies."""

from pyspark.sql import DataFrame, SparkSession

from hedgerow.operators import custom, replication, signals
from hedgerow.plans.tables import CROSSOVER_TABLES, Tables


def crossover_signal(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Persist each future's moving-average crossover and the return from following the previous day's signal."""
    return Tables(spark, data_dir, **options).store("crossover_signal").crossover_signal


def crossover_sweep(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Backtest the crossover rule on every future for the standard and grid span pairs in a single pass."""
    tables = Tables(spark, data_dir, **options)
    return signals.backtest_crossover_pairs(
        tables.futures_panel, tables.settings.all_pairs
    )


def trend_grid(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Persist volatility-scaled crossover signals at several span pairs for every listed contract."""
    return (
        Tables(spark, data_dir, **options)
        .store("book_contracts", "trend_grid")
        .trend_grid
    )


def ensemble_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Average the grid's lagged signals into one trend per contract and day."""
    return Tables(spark, data_dir, **options).store("book_contracts").ensemble_trend


def rate_features(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Derive the trailing change and a lagged trend from every book's mortgage rate."""
    return Tables(spark, data_dir, **options).rate_features


def short_breadth(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the downtrending contracts per book and day."""
    return Tables(spark, data_dir, **options).store("book_contracts").short_breadth


def short_duration(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the mean duration of each book's downtrending contracts with its index duration."""
    return Tables(spark, data_dir, **options).store("book_contracts").short_duration


def inverse_vol_weights(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Persist inverse-volatility weights for each book's trend positions, based on trailing volatility."""
    return (
        Tables(spark, data_dir, **options)
        .store("book_contracts", "inverse_vol_weights")
        .inverse_vol_weights
    )


def trend_replication(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Replicate each book's trend benchmark with both equal and inverse-volatility weights.

    Persists ``crossover_signal``, ``inverse_vol_weights`` and the result.
    """
    tables = Tables(spark, data_dir, out_dir, **options)
    tables.store(
        *CROSSOVER_TABLES,
        "misc_series",
        "sized_signals",
        "inverse_vol_weights",
        "trend_replication"
    )
    return tables.trend_replication


def replication_correlation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Correlate the levels of the two replicas and their benchmark."""
    return (
        Tables(spark, data_dir, **options)
        .store("book_contracts")
        .replication_correlation
    )


def replication_tracking(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute yearly replica tracking metrics from daily returns, since trending levels can correlate spuriously."""
    return replication.compute_tracking_metrics(
        Tables(spark, data_dir, **options).store("book_contracts").replicas
    )


def custom_series_function(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Split each future's history into the long and short episodes of the crossover rule, at every span pair.

    Use this as a template for running a custom pandas function through `custom.apply_per_series`.
    """
    tables = Tables(spark, data_dir, **options)
    prices = tables.futures_panel.select("contract", "trade_date", "px", "px_bps")
    parameter_sets = [
        {"short_window": short, "long_window": long}
        for short, long in tables.settings.all_pairs
    ]
    return custom.apply_per_series(
        prices,
        ["contract"],
        custom.position_episodes,
        custom.EPISODE_SCHEMA,
        parameter_sets,
    )
