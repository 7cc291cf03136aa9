"""Payoff profiles: trailing P&L against the underlying rate move or signal, and the curvature of that relationship."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hedgerow.functions.series import daily_window, change, rolling
from hedgerow.operators.combine import fan_out, union_by_name
from hedgerow.operators.replication import LEVEL_COLUMNS, UNPIVOT_LEVELS_EXPR
from hedgerow.settings import DEFAULTS


def build_rate_payoff_profile(
    books: DataFrame,
    index_series: DataFrame,
    rate_features: DataFrame,
    window_size: int = DEFAULTS.payoff_window,
) -> DataFrame:
    """Join ``bps_30``, the index's rolling P&L over ``window_size`` rows, to each feature of the book's rate."""
    rolling_pnl_df = (
        index_series.withColumn(
            "bps_30", rolling(F.sum, "px_bps", daily_window("index_code"), window_size)
        )
        .filter("bps_30 IS NOT NULL")
        .select("index_code", "trade_date", "bps_30")
    )
    return (
        fan_out(
            books.select("book_id", "index_code", "rate_code"),
            rolling_pnl_df,
            "index_code",
        )
        .join(rate_features, ["rate_code", "trade_date"])
        .select("book_id", "feature", "trade_date", "feature_value", "bps_30")
    )


def build_trend_payoff_profile(
    replicas: DataFrame, window_size: int = DEFAULTS.payoff_window
) -> DataFrame:
    """Pair the daily mean signal with ``pnl_30``, the ``window_size``-row change in the benchmark and each replica."""
    book_window = daily_window("book_id")
    return (
        replicas.withColumns(
            {
                column: change(column, book_window, window_size)
                for column in LEVEL_COLUMNS.values()
            }
        )
        .selectExpr("*", f"{UNPIVOT_LEVELS_EXPR} AS (series, pnl_30)")
        .filter("pnl_30 IS NOT NULL")
        .select("book_id", "series", "trade_date", "pnl_30", "mean_signal")
    )


def fit_payoff_curvature(
    rate_profile: DataFrame, trend_profile: DataFrame, min_days: int = 30
) -> DataFrame:
    """Fit a least-squares quadratic to each profile with at least ``min_days`` points and three distinct x values.

    The fit uses u = x - mean(x) to keep the normal equations well conditioned, then converts the coefficients to x.
    """
    points_df = union_by_name(
        rate_profile.selectExpr(
            "book_id", "feature AS profile", "feature_value AS x", "bps_30 AS y"
        ),
        trend_profile.selectExpr(
            "book_id", "series AS profile", "mean_signal AS x", "pnl_30 AS y"
        ),
    )
    profile_window = Window.partitionBy("book_id", "profile")
    moments_df = (
        points_df.withColumns(
            {
                f"{agg_name}_x": expr(f"{agg_name}(x)").over(profile_window)
                for agg_name in ("min", "avg", "max")
            }
        )
        .selectExpr("*", "x - avg_x AS u", "u * u AS v")
        .groupBy("book_id", "profile")
        .agg(
            expr("count(*) AS n_days"),
            expr("bool_or(min_x < x AND x < max_x) AS has_three_x"),
            expr("max(avg_x) AS centre"),
            expr("avg(v) AS mean_v"),
            expr("avg(y) AS mean_y"),
            expr("IF(min(y) < max(y), var_pop(y), NULL) AS yy"),
            *(
                expr(f"covar_pop({a}, {b}) AS {a}{b}")
                for a, b in ("uu", "uv", "vv", "uy", "vy")
            ),
        )
        .filter(f"n_days >= {min_days} AND has_three_x")
    )
    return moments_df.selectExpr(
        "*",
        "try_divide(uu * vy - uv * uy, uu * vv - uv * uv) AS curvature",
        "try_divide(uy - curvature * uv, uu) AS central_slope",
    ).selectExpr(
        "book_id",
        "profile",
        "n_days",
        "mean_y - central_slope * centre + curvature * (centre * centre - mean_v) AS intercept",
        "central_slope - 2 * curvature * centre AS slope",
        "curvature",
        "try_divide(central_slope * uy + curvature * vy, yy) AS r2",
    )
