"""Comparison of hedge selection rules within a book, across books and out of sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, count, expr, lag

from hedgerow.functions.dates import month_start
from hedgerow.functions.series import preceding_window, daily_window
from hedgerow.functions.statistics import sharpe_ratio, total_return
from hedgerow.operators.ranking import OVER_BOOK_DAY
from hedgerow.operators.selection import RULE_SPAN
from hedgerow.settings import TIE_TOLERANCE

# The interval around the median is several times wider than the rank error of percentile_approx.
_MEDIAN_BRACKET_PERCENTILES = "array(0.4999D, 0.5001D)"
_PERCENTILE_ACCURACY = 50_000


def hedge_rule_league(rule_basis: DataFrame, n_rules: int) -> DataFrame:
    """Rank each book's rules by Sharpe ratio over the days on which all ``n_rules`` have a return.

    Rules within the tie tolerance of each other share a rank.
    """
    metrics_df = (
        days_with_every_rule(rule_basis, n_rules)
        .withColumn(
            "lag_contract", lag("contract").over(daily_window("book_id", "hedge_rule"))
        )
        .groupBy("book_id", "hedge_rule")
        .agg(
            expr("count(*) AS n_days"),
            sharpe_ratio("basis_rtn").alias("sharpe"),
            total_return("basis_rtn").alias("total_rtn"),
            expr("count_if(contract <> lag_contract) AS n_switches"),
        )
    )
    n_better = f"size(filter(rivals, rival -> rival - sharpe > {TIE_TOLERANCE}D))"
    return metrics_df.withColumn(
        "rivals", collect_list("sharpe").over(Window.partitionBy("book_id"))
    ).selectExpr(
        *metrics_df.columns, f"IF(sharpe IS NULL, NULL, 1 + {n_better}) AS place"
    )


def rule_win_rates(rankings: DataFrame) -> DataFrame:
    """Compute how often and by how much each rule's Sharpe ratio beats the duration-matching baseline across books."""
    valid_df = rankings.filter("sharpe IS NOT NULL")
    baseline_df = valid_df.filter("hedge_rule = 'match'").selectExpr(
        "book_id", "sharpe AS match_sharpe"
    )
    sharpe_diffs_df = (
        valid_df.filter("hedge_rule <> 'match'")
        .join(baseline_df, "book_id")
        .selectExpr("hedge_rule", "sharpe - match_sharpe AS edge")
    )
    # An exact median buffers every distinct value of a rule in one task. Clamping the values to a narrow interval
    # around the median preserves it and leaves few distinct values. The bounds have only one row per rule.
    median_bounds_df = sharpe_diffs_df.groupBy("hedge_rule").agg(
        expr(
            f"percentile_approx(edge, {_MEDIAN_BRACKET_PERCENTILES}, {_PERCENTILE_ACCURACY}) AS bracket"
        )
    )
    n_wins = f"count_if(edge > {TIE_TOLERANCE}D)"
    return (
        sharpe_diffs_df.join(broadcast(median_bounds_df), "hedge_rule")
        .groupBy("hedge_rule")
        .agg(
            expr("count(*) AS n_books"),
            expr(f"{n_wins} AS n_wins"),
            expr(f"count_if(edge < -{TIE_TOLERANCE}D) AS n_losses"),
            expr(f"{n_wins} / count(*) AS win_rate"),
            expr("avg(edge) AS mean_edge"),
            expr(
                "median(least(greatest(edge, bracket[0]), bracket[1])) AS median_edge"
            ),
        )
    )


def walk_forward_span(
    ratio_basis: DataFrame, n_rules: int, min_train_days: int = 60
) -> DataFrame:
    """For each month, select the span with the best Sharpe ratio on all earlier days, with its out-of-sample return.

    ``ratio_basis`` holds the returns of the ``n_rules`` ratio rules; only days with all of them are used. Ties go
    to the largest span, as it has the lowest turnover.
    """
    train_window = preceding_window(daily_window("book_id", "span"))
    monthly_df = (
        days_with_every_rule(ratio_basis, n_rules)
        .withColumn("span", expr(RULE_SPAN))
        .withColumns(
            {
                "n_past": count("*").over(train_window),
                "past_sharpe": sharpe_ratio("basis_rtn", over=train_window),
            }
        )
        .groupBy("book_id", month_start(), "span")
        .agg(
            expr("min(n_past) AS n_train"),
            expr("min_by(past_sharpe, trade_date) AS train_sharpe"),
            expr("count(*) AS n_days"),
            total_return("basis_rtn").alias("month_rtn"),
        )
        .filter(f"n_train >= {min_train_days}")
    )
    month_window = Window.partitionBy("book_id", "month_start")
    return (
        monthly_df.withColumn("best_sharpe", F.max("train_sharpe").over(month_window))
        .filter(f"train_sharpe >= best_sharpe - {TIE_TOLERANCE}D")
        .withColumn("best_span", F.max("span").over(month_window))
        .filter("span = best_span")
        .select(*monthly_df.columns)
    )


def smoothing_frontier(ratio_basis: DataFrame, n_rules: int) -> DataFrame:
    """Compute each span's Sharpe ratio, switch count and mean duration gap on days when all ``n_rules`` are priced.

    ``efficient`` marks the Pareto frontier: no other span in the book is better on one metric and worse on none.
    Differences within the tie tolerance are ignored and nulls rank last. ``ratio_basis`` must have same-day durations.
    """
    metrics_df = (
        days_with_every_rule(ratio_basis, n_rules)
        .withColumn(
            "lag_contract", lag("contract").over(daily_window("book_id", "hedge_rule"))
        )
        .groupBy("book_id", expr(f"{RULE_SPAN} AS span"))
        .agg(
            expr("count(*) AS n_days"),
            sharpe_ratio("basis_rtn").alias("sharpe"),
            expr("count_if(contract <> lag_contract) AS n_switches"),
            expr("avg(abs(ctd_dur - mod_dur)) AS mean_abs_gap"),
        )
    )
    costs_expr = "array(coalesce(-sharpe, double('inf')), n_switches, coalesce(mean_abs_gap, double('inf')))"

    def has_any_lower_cost(left: str, right: str) -> str:
        return f"array_contains(zip_with({left}, {right}, (a, b) -> a < b - {TIE_TOLERANCE}D), true)"

    dominates_expr = f"{has_any_lower_cost('rival', costs_expr)} AND NOT {has_any_lower_cost(costs_expr, 'rival')}"
    book_costs = expr(f"collect_list({costs_expr})").over(Window.partitionBy("book_id"))
    efficient_expr = f"NOT exists(rivals, rival -> {dominates_expr}) AS efficient"
    return metrics_df.withColumn("rivals", book_costs).selectExpr(
        *metrics_df.columns, efficient_expr
    )


def days_with_every_rule(rule_basis: DataFrame, n_rules: int) -> DataFrame:
    """Filter to the days on which all ``n_rules`` of a book have a return."""
    return rule_basis.selectExpr("*", f"count(*) {OVER_BOOK_DAY} AS n_rules").filter(
        f"n_rules = {n_rules}"
    )
