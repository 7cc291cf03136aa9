"""Jobs that compute hedge weights, score candidate contracts and select hedges."""

from pyspark.sql import DataFrame, SparkSession

from hedgerow.operators import hedges, scores, selection
from hedgerow.plans.tables import LEVEL_TABLES, PANEL_TABLES, Tables


def duration_hedge_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Build each book's daily hedge sheet with the selected contract, a switch flag and the weights.

    Persists both panels, ``matched_contract`` and ``hedge_weights``.
    """
    tables = Tables(spark, data_dir, out_dir, **options).store(
        *PANEL_TABLES, "matched_contract", "hedge_weights"
    )
    return hedges.build_hedge_sheet(tables.matched_contract, tables.hedge_weights)


def hedge_weights(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Persist fully invested, duration-neutral weights for hedging each book's index with each of its contracts."""
    return (
        Tables(spark, data_dir, **options)
        .store("book_contracts", "hedge_weights")
        .hedge_weights
    )


def bounded_hedge_weights(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Persist duration-neutral weights with a floor on each leg, and the residual exposure from lagging them a day."""
    return (
        Tables(spark, data_dir, **options)
        .store("book_contracts", "bounded_hedge_weights")
        .bounded_hedge_weights
    )


def duration_gap(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the duration gap between each contract and its book's index."""
    return hedges.duration_gap(
        Tables(spark, data_dir, **options).store("book_contracts").return_legs
    )


def logistic_score(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score each candidate by its trend, weighted by a logistic function of the previous day's duration gap."""
    return scores.compute_logistic_score(
        Tables(spark, data_dir, **options).store(*LEVEL_TABLES).candidates
    )


def ratio_score(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score each candidate so that both a downtrend and a small duration gap lower the score."""
    return scores.compute_ratio_score(
        Tables(spark, data_dir, **options).store(*LEVEL_TABLES).candidates
    )


def smoothed_score(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Smooth the ratio scores at several spans to reduce turnover, forward-filling missing days."""
    tables = Tables(spark, data_dir, **options).store(*LEVEL_TABLES)
    return tables.from_candidates(
        lambda candidates: scores.compute_smoothed_score(
            candidates, tables.settings.smoothing_spans
        )
    )


def matched_contract(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Persist the contract closest in duration to the index each day, along with the previous selection."""
    return (
        Tables(spark, data_dir, **options)
        .store("book_contracts", "matched_contract")
        .matched_contract
    )


def best_matches_with_ties(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return all contracts tied for each day's best duration match, such as a mini and its full-size contract."""
    tables = Tables(spark, data_dir, **options).store("book_contracts")
    return selection.select_best_matches_with_ties(tables.bps_legs)


def lagged_duration_match(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Select the hedge using only the previous day's durations, and evaluate the match on the current day."""
    return Tables(spark, data_dir, **options).store(*LEVEL_TABLES).lagged_duration_match


def weakest_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Select the contract with the lowest trend as the short leg each day."""
    return Tables(spark, data_dir, **options).store("book_contracts").weakest_trend


def logistic_selection(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Select the contract with the lowest logistic score each day."""
    return selection.filter_logistic_selection(
        Tables(spark, data_dir, **options).store(*LEVEL_TABLES).logistic_choices
    )


def score_selection(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Select the contract with the lowest ratio score each day, unsmoothed and at every smoothing span."""
    return Tables(spark, data_dir, **options).store(*LEVEL_TABLES).score_selection


def selected_hedge_weights(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Persist the weights of the hedge selected by logistic score, computed from lagged durations."""
    return (
        Tables(spark, data_dir, **options)
        .store(*LEVEL_TABLES, "selected_hedge_weights")
        .selected_hedge_weights
    )
