"""End-to-end studies. Each reads the raw feeds, persists a set of report tables and returns the main one.

Studies run with the same ``out_dir`` reuse the panels, the trend grid and the fixed hedges.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hedgerow.plans.tables import CROSSOVER_TABLES, LEVEL_TABLES, PANEL_TABLES, Tables
from hedgerow.settings import DEFAULTS, Settings


def basis_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Backtest each future as a fixed duration-neutral hedge against a strategy that switches by duration.

    Returns each strategy's Sharpe ratio. Other reports cover cumulative P&L and correlations with trend following.
    """
    shared = (*PANEL_TABLES, *CROSSOVER_TABLES, "misc_series", "trend_replication")
    reports = (
        "cumulative_spread",
        "strategy_correlation",
        "cross_family_correlation",
        "basis_sharpe",
    )
    return (
        Tables(spark, data_dir, out_dir, **options)
        .store(*shared, *reports)
        .basis_sharpe
    )


def rate_trend_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Analyse how futures trends and payoffs relate to moves in the mortgage rate.

    Returns the correlations among each book's futures signals and rate trend. Other reports cover benchmark
    replication and payoff profiles.
    """
    shared = (*CROSSOVER_TABLES, "misc_series", "rate_features", "replicas")
    reports = (
        "trend_replication",
        "replication_correlation",
        "rate_payoff_profile",
        "trend_payoff_profile",
        "signal_correlation",
    )
    return (
        Tables(spark, data_dir, out_dir, **options)
        .store(*shared, *reports)
        .signal_correlation
    )


def constant_basis_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Assess whether a hedge contract's convexity explains the residual duration exposure.

    Returns mean convexity and mean exposure. Other reports cover bounded weights and compounded returns.
    """
    shared = (*LEVEL_TABLES, "constant_basis_return")
    reports = ("bounded_hedge_weights", "cumulative_basis", "convexity_vs_exposure")
    return (
        Tables(spark, data_dir, out_dir, **options)
        .store(*shared, *reports)
        .convexity_vs_exposure
    )


def trend_hedge_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Compare shorting the weakest-trending future with holding a fixed hedge.

    Returns the compounded basis of both. Other reports cover signal covariance and PCA, the count and duration of
    downtrending contracts, and short-leg P&L.
    """
    signal_tables = (
        *LEVEL_TABLES,
        "trend_grid",
        "contract_days",
        "signal_series",
        "weakest_legs",
    )
    return_tables = ("panel_returns", "constant_basis_return", "trend_basis")
    reports = (
        "signal_covariance",
        "signal_pca",
        "short_breadth",
        "short_duration",
        "trend_short_leg",
        "cumulative_trend_basis",
    )
    return (
        Tables(spark, data_dir, out_dir, **options)
        .store(*signal_tables, *return_tables, *reports)
        .cumulative_trend_basis
    )


def duration_trend_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Evaluate the performance and duration mismatch of the logistic rule, which weighs trend against duration.

    Returns the Sharpe ratio and mean duration gap of the rule and of each fixed contract. Other reports cover the
    rule's weights, compounded basis and short-leg P&L.
    """
    signal_tables = (
        *LEVEL_TABLES,
        "trend_grid",
        "contract_days",
        "unquoted_days",
        "logistic_choices",
    )
    return_tables = ("panel_returns", "constant_basis_return", "mean_duration_gap")
    reports = (
        "selected_hedge_weights",
        "score_short_leg",
        "cumulative_score_basis",
        "sharpe_vs_gap",
    )
    return (
        Tables(spark, data_dir, out_dir, **options)
        .store(*signal_tables, *return_tables, *reports)
        .sharpe_vs_gap
    )


def smoothing_turnover_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spans: Sequence[int] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure how smoothing the score at each of ``spans`` affects holding periods and hedge duration dispersion.

    Returns one row per book and span, including span 0 (unsmoothed). Other reports cover the comparison with
    duration matching and the individual holding periods.
    """
    if spans is not None:
        settings = replace(
            settings, smoothing_spans=tuple(span for span in spans if span != 0)
        )
    shared = (*LEVEL_TABLES, "trend_grid", "span_choices")
    reports = (
        "selection_vs_match",
        "duration_dispersion",
        "holding_periods",
        "holding_histogram",
        "turnover_summary",
    )
    return (
        Tables(spark, data_dir, out_dir, settings)
        .store(*shared, *reports)
        .turnover_summary
    )


def smoothing_frontier_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spans: Sequence[int] = (1, 5, 10, 20, 30, 60, 120, 250),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the Pareto-optimal smoothing spans across turnover, duration match and Sharpe ratio.

    Returns one row per book and span. Span 1 only forward-fills scores across missing days.
    """
    tables = Tables(
        spark,
        data_dir,
        out_dir,
        replace(settings, smoothing_spans=tuple(sorted(set(spans)))),
    )
    return tables.store(
        *LEVEL_TABLES, "trend_grid", "smoothing_frontier"
    ).smoothing_frontier


def point_in_time_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Backtest duration matching using only the quotes available as of each morning.

    Returns daily selections and returns alongside those from restated data. A second report lists the mismatched days.
    """
    tables = Tables(spark, data_dir, out_dir, **options)
    return tables.store(
        *LEVEL_TABLES, "point_in_time_basis", "view_disagreements"
    ).point_in_time_basis


def contract_exclusion_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Run a leave-one-out analysis of each rule's sensitivity to individual contracts.

    Returns each rule's Sharpe ratio on the full universe and with each contract excluded in turn.
    """
    return (
        Tables(spark, data_dir, out_dir, **options)
        .store(*LEVEL_TABLES, "contract_exclusion")
        .contract_exclusion
    )


def volatility_regime_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Compare trend-based selection with duration matching across volatility regimes.

    Returns each rule's performance by tercile of the book's volatility index.
    """
    tables = Tables(spark, data_dir, out_dir, **options)
    return tables.store(
        *LEVEL_TABLES, "misc_series", "regime_performance"
    ).regime_performance
