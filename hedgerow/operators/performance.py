"""Performance metrics and residual duration exposure for the basis strategies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lag, lit

from hedgerow.functions.dates import month_start
from hedgerow.functions.series import daily_window, expanding_window
from hedgerow.functions.statistics import date_range, sample_std, sharpe_ratio
from hedgerow.functions.tickers import contract_label_sql
from hedgerow.operators.combine import union_by_name
from hedgerow.operators.curves import SIGNAL
from hedgerow.settings import DEFAULTS, TRADING_DAYS

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def basis_sharpe(basis_spreads: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and Sharpe ratio of each strategy's spread over its full history."""
    return basis_spreads.groupBy("book_id", "strategy").agg(
        expr("count(*) AS n_days"),
        expr("avg(spread) AS mean_spread"),
        sample_std("spread").alias("std_spread"),
        sharpe_ratio("spread").alias("sharpe"),
    )


def compute_spread_drawdowns(cumulative_spread: DataFrame) -> DataFrame:
    """Compute each strategy's total spread, maximum drawdown, trough date and final drawdown."""
    peak = F.max("cum_spread").over(
        expanding_window(daily_window("book_id", "strategy"))
    )
    return (
        cumulative_spread.withColumn(
            "drawdown", greatest(peak, lit(0.0)) - col("cum_spread")
        )
        .groupBy("book_id", "strategy")
        .agg(
            expr("max_by(cum_spread, trade_date) AS total_spread"),
            expr("max(drawdown) AS max_drawdown"),
            expr(
                "IF(max(drawdown) > 0, min_by(trade_date, struct(-drawdown, trade_date)), NULL) AS trough_date"
            ),
            expr("max_by(drawdown, trade_date) AS last_drawdown"),
        )
    )


def rule_trading_costs(
    rule_basis: DataFrame, cost: float = DEFAULTS.trading_cost
) -> DataFrame:
    """Compute each rule's futures turnover and its Sharpe ratio gross and net of ``cost`` per unit traded.

    Turnover is the absolute weight change if the contract is unchanged; a switch closes the old position and opens
    the new one. ``break_even_cost`` is the cost at which the net return is zero, negative if the gross return is.
    """
    rule_window = daily_window("book_id", "hedge_rule")
    lag_columns = {
        "lag_contract": lag("contract").over(rule_window),
        "lag_weight": lag("tsy_weight", 1, 0.0).over(rule_window),
    }
    return (
        rule_basis.withColumns(lag_columns)
        .selectExpr(
            "*",
            "IF(contract = lag_contract, abs(tsy_weight - lag_weight), tsy_weight + lag_weight) AS traded",
        )
        .groupBy("book_id", "hedge_rule")
        .agg(
            expr("count(*) AS n_days"),
            expr(f"avg(traded) * {TRADING_DAYS} AS annual_turnover"),
            sharpe_ratio("basis_rtn").alias("gross_sharpe"),
            sharpe_ratio(f"basis_rtn - {cost}D * traded").alias("net_sharpe"),
            expr("try_divide(sum(basis_rtn), sum(traded)) AS break_even_cost"),
        )
    )


def compute_lookahead_bias(held_matches: DataFrame) -> DataFrame:
    """Compute, per book, the adaptive basis gain from using same-day weights instead of the previous day's."""
    return held_matches.groupBy("book_id").agg(
        expr("count(*) AS n_days"),
        sharpe_ratio("spread").alias("sharpe_same_day"),
        sharpe_ratio("lag_spread").alias("sharpe_lagged"),
        expr("sum(spread - lag_spread) AS total_gain"),
        expr("max(abs(spread - lag_spread)) AS max_abs_diff"),
    )


def convexity_vs_exposure(
    constant_basis_return: DataFrame, futures_levels: DataFrame
) -> DataFrame:
    """Join each fixed hedge's mean absolute duration exposure to the contract's full-history mean convexity."""
    convexity = futures_levels.groupBy("contract").agg(
        expr("avg(ctd_cnvx) AS mean_cnvx")
    )
    return (
        constant_basis_return.filter("complete")
        .groupBy("book_id", "contract")
        .agg(
            expr("count(*) AS n_days"),
            *date_range(),
            expr("avg(abs(duration_exposure)) AS mean_abs_exposure"),
        )
        .join(convexity, "contract")
        .select(
            "book_id",
            "contract",
            "n_days",
            "first_date",
            "last_date",
            "mean_cnvx",
            "mean_abs_exposure",
        )
    )


def mean_duration_gap(legs: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the mean absolute duration gap of each fixed contract and one rule's selections (strategy 'signal')."""
    gap_expr = "abs(ctd_dur - mod_dur) AS abs_gap"
    gaps = union_by_name(
        legs.selectExpr(
            "book_id", f"{contract_label_sql(SIGNAL)} AS strategy", gap_expr
        ),
        selections.selectExpr("book_id", f"'{SIGNAL}' AS strategy", gap_expr),
    )
    return (
        gaps.filter("abs_gap IS NOT NULL")
        .groupBy("book_id", "strategy")
        .agg(expr("count(*) AS n_days"), expr("avg(abs_gap) AS mean_abs_gap"))
    )


def sharpe_vs_gap(
    basis_comparison: DataFrame, mean_duration_gap: DataFrame
) -> DataFrame:
    """Join each compared strategy's Sharpe ratio to its mean absolute duration gap."""
    return (
        basis_comparison.groupBy("book_id", "strategy")
        .agg(expr("count(*) AS n_days"), sharpe_ratio("basis_rtn").alias("sharpe"))
        .join(mean_duration_gap.drop("n_days"), ["book_id", "strategy"], "left")
    )


def compute_exposure_quantiles(bounded_hedges: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of absolute duration exposure across all books, using mergeable sketches."""
    return (
        bounded_hedges.filter("duration_exposure IS NOT NULL")
        .select(month_start(), F.abs("duration_exposure").alias("exposure"))
        .groupBy("month_start")
        .agg(
            expr("count(*) AS n_rows"),
            expr(
                f"percentile_approx(exposure, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY}) AS q"
            ),
            expr("max(exposure) AS max_exposure"),
        )
        .selectExpr(
            "month_start",
            "n_rows",
            "q[0] AS p50",
            "q[1] AS p95",
            "q[2] AS p99",
            "max_exposure",
        )
    )
