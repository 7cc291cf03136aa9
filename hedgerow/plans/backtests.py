"""Backtest jobs that compute the daily and cumulative P&L of hedging strategies."""

from pyspark.sql import DataFrame, SparkSession

from hedgerow.operators import basis
from hedgerow.plans.tables import CROSSOVER_TABLES, LEVEL_TABLES, PANEL_TABLES, Tables


def constant_basis_bps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the daily duration-scaled P&L of the index hedged with each fixed contract."""
    return Tables(spark, data_dir, **options).store("book_contracts").constant_basis_bps


def constant_basis_return(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the daily percent return of the index hedged with each fixed contract at prior-day bounded weights."""
    return (
        Tables(spark, data_dir, **options).store("book_contracts").constant_basis_return
    )


def adaptive_basis(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the daily duration-scaled P&L of hedging with the previous day's best duration match."""
    return Tables(spark, data_dir, **options).store(*PANEL_TABLES).adaptive_basis


def trend_basis(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute and store the daily percent return of hedging with the lowest-trend contract."""
    return (
        Tables(spark, data_dir, **options)
        .store("book_contracts", "trend_basis")
        .trend_basis
    )


def score_basis(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the daily percent return of hedging with the contract selected by logistic score."""
    return Tables(spark, data_dir, **options).store(*LEVEL_TABLES).score_basis


def rule_basis(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute every selection rule's daily percent return, using the same sizing and pricing for comparability."""
    tables = Tables(spark, data_dir, **options).store(*LEVEL_TABLES)
    return tables.basis_of(*tables.all_rules)


def basis_trend_blend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the daily and cumulative P&L of the adaptive basis combined with the trend portfolio."""
    tables = Tables(spark, data_dir, **options).store(*PANEL_TABLES)
    return basis.blend_basis_and_trend(tables.adaptive_basis, tables.trend_portfolio)


def cumulative_spread(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the cumulative P&L of each fixed-contract basis and the adaptive basis, tagged with the contract held."""
    return Tables(spark, data_dir, **options).store(*PANEL_TABLES).cumulative_spread


def cumulative_basis(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compound each fixed-contract basis over its own history and over the days common to all of a book's contracts."""
    return (
        Tables(spark, data_dir, **options)
        .store("book_contracts", "constant_basis_return")
        .cumulative_basis
    )


def cumulative_score_basis(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compound the basis selected by logistic score and every fixed-contract basis over the same days."""
    tables = Tables(spark, data_dir, **options)
    return tables.store(
        *LEVEL_TABLES, "constant_basis_return", "score_basis"
    ).cumulative_score_basis


def trend_short_leg(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare shorting the lowest-trend contract with shorting each fixed contract, over their common days."""
    tables = Tables(spark, data_dir, **options)
    return tables.store(
        "book_contracts", "futures_levels", "panel_returns", "weakest_legs"
    ).trend_short_leg


def score_short_leg(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare shorting the contract selected by logistic score with shorting each fixed contract."""
    tables = Tables(spark, data_dir, **options)
    return tables.store(
        *LEVEL_TABLES, "unquoted_days", "panel_returns", "logistic_choices"
    ).score_short_leg


def strategy_panel(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Combine each book's basis and trend-following strategies into one labelled daily table."""
    return (
        Tables(spark, data_dir, **options)
        .store(*PANEL_TABLES, *CROSSOVER_TABLES, "misc_series")
        .strategy_panel
    )
