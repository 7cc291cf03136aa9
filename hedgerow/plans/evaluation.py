"""Jobs that evaluate hedging rules on duration match, turnover and risk-adjusted return."""

from pyspark.sql import DataFrame, SparkSession

from hedgerow.operators import league, performance, risk, turnover
from hedgerow.plans.tables import LEVEL_TABLES, PANEL_TABLES, Tables


def duration_tracking(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the daily hedge duration and index duration for every rule."""
    tables = Tables(spark, data_dir, **options).store(*LEVEL_TABLES)
    return turnover.duration_tracking(tables.choices(*tables.all_rules))


def duration_by_contract(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Split the matched hedge's duration into one series per contract, null while that contract is not held.

    Use `turnover.pivot_durations` to pivot one book of the result to one column per contract.
    """
    tables = Tables(spark, data_dir, **options).store(
        *LEVEL_TABLES, "lagged_duration_match"
    )
    return turnover.split_duration_by_contract(tables.lagged_duration_match)


def mean_duration_gap(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the mean duration gap to the index for each fixed contract and for the logistic score's selection."""
    return Tables(spark, data_dir, **options).store(*LEVEL_TABLES).mean_duration_gap


def selection_vs_match(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare each smoothing span's daily hedge with the pure duration match."""
    return Tables(spark, data_dir, **options).store(*LEVEL_TABLES).selection_vs_match


def duration_dispersion(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the standard deviation of each hedge's duration, as a proxy for turnover."""
    return Tables(spark, data_dir, **options).store(*LEVEL_TABLES).duration_dispersion


def holding_periods(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List every completed holding period of a hedge contract with its length in weekdays."""
    return Tables(spark, data_dir, **options).store(*LEVEL_TABLES).holding_periods


def holding_histogram(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count holding periods by length in 20 equal-width bins per book and smoothing span."""
    return Tables(spark, data_dir, **options).store(*LEVEL_TABLES).holding_histogram


def hedge_rule_league(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank each book's selection rules by Sharpe ratio on their common days, including return and switch count."""
    return Tables(spark, data_dir, **options).store(*LEVEL_TABLES).hedge_rule_league


def rule_win_rates(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute how often trend-based selection outperforms duration matching across all books."""
    tables = Tables(spark, data_dir, **options).store(
        *LEVEL_TABLES, "hedge_rule_league"
    )
    return league.rule_win_rates(tables.hedge_rule_league)


def rule_trading_costs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each rule's futures trading costs and its return net of those costs."""
    tables = Tables(spark, data_dir, **options).store(*LEVEL_TABLES)
    cost = tables.settings.trading_cost
    return tables.basis_of(
        *tables.all_rules,
        then=[lambda basis: performance.rule_trading_costs(basis, cost)]
    )


def walk_forward_span(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Select each book's smoothing span monthly from past results only, and report its out-of-sample return."""
    tables = Tables(spark, data_dir, **options).store(*LEVEL_TABLES)
    rules = tables.ratio_rules
    return tables.basis_of(
        *rules, then=[lambda basis: league.walk_forward_span(basis, len(rules))]
    )


def spread_drawdowns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the maximum drawdown of each fixed and adaptive basis, a risk that the Sharpe ratio does not capture."""
    return performance.compute_spread_drawdowns(
        Tables(spark, data_dir, **options).store(*PANEL_TABLES).cumulative_spread
    )


def lookahead_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure the look-ahead bias in the adaptive basis from using weights that are known only at the close."""
    return performance.compute_lookahead_bias(
        Tables(spark, data_dir, **options).store(*PANEL_TABLES).held_matches
    )


def exposure_quantiles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate monthly quantiles of the residual duration exposure of prior-day hedges across all books."""
    tables = Tables(spark, data_dir, **options).store("book_contracts")
    return performance.compute_exposure_quantiles(tables.bounded_hedges)


def rule_edge_bootstrap(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Bootstrap a confidence interval for the Sharpe ratio difference between each rule and duration matching."""
    return risk.bootstrap_sharpe_difference(
        Tables(spark, data_dir, **options).store(*LEVEL_TABLES).common_basis
    )


def basis_tail_risk(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate each rule's daily value at risk and expected shortfall from the trailing year, and count breaches."""
    tables = Tables(spark, data_dir, **options).store(*LEVEL_TABLES)
    return tables.basis_of(*tables.all_rules, then=[risk.tail_risk])
