"""Contract weights fitted to a book's trend returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, row_number

from hedgerow.functions.series import daily_window, simple_return
from hedgerow.operators.combine import fan_out_to_books
from hedgerow.operators.curves import flag_common_days
from hedgerow.operators.linear import SERIES_PER_TILE, Transform, solve_min_norm_weights
from hedgerow.operators.packed import get_distinct_days, pack_series, to_matrix
from hedgerow.settings import TRADING_DAYS

# Covariance eigenvalues and singular values of the returns up to this fraction of the largest are treated as 0.
_ZERO_TOLERANCE = 1e-10


def pack_common_returns(
    book_contracts: DataFrame, crossover_signal: DataFrame
) -> DataFrame:
    """Pack each contract's trend returns into a series, keeping days on which all of the book's contracts have one."""
    returns = fan_out_to_books(book_contracts, crossover_signal)
    common_days = flag_common_days(returns, ["signal_rtn"]).filter("all_signal_rtn")
    common_returns = returns.join(common_days, ["book_id", "trade_date"], "left_semi")
    return pack_series(
        common_returns.withColumnRenamed("contract", "series"),
        ["book_id", "series"],
        "signal_rtn",
    )


def compute_risk_parity_weights(
    tiled: DataFrame, tile_size: int = SERIES_PER_TILE, min_days: int = 60
) -> DataFrame:
    """Compute positive weights under which every contract contributes equally to the book's variance.

    Books with fewer than ``min_days`` common days or a singular covariance matrix are excluded. The matrix is always
    singular with more contracts than days, so such books are filtered out before they can exhaust a task's memory.
    """
    return (
        tiled.filter(
            f"size(days) >= {max(min_days, 2)} AND size(days) > (n_tiles - 1L) * {tile_size}"
        )
        .groupBy("book_id")
        .applyInArrow(
            _compute_book_risk_parity,
            "book_id bigint, contract string, n_days bigint, weight double, risk_share double, book_vol double",
        )
    )


def regression_days(
    book_contracts: DataFrame,
    books: DataFrame,
    crossover_signal: DataFrame,
    misc_series: DataFrame,
    min_train_days: int = 60,
) -> DataFrame:
    """Return each book's days that have a benchmark return (``target``) and at least one trend return.

    The earliest 80% are flagged ``train``. Books with fewer than ``min_train_days`` training days are excluded.
    """
    targets = (
        misc_series.withColumn(
            "target", simple_return("quote_value", daily_window("series"))
        )
        .filter("target IS NOT NULL")
        .selectExpr("series AS benchmark_code", "trade_date", "target")
    )
    window_columns = {
        "day_number": row_number().over(daily_window("book_id")),
        "n_days": count("*").over(Window.partitionBy("book_id")),
    }
    return (
        fan_out_to_books(book_contracts, crossover_signal)
        .select("book_id", "trade_date")
        .distinct()
        .join(books.select("book_id", "benchmark_code"), "book_id")
        .join(targets, ["benchmark_code", "trade_date"])
        .withColumns(window_columns)
        .selectExpr(
            "book_id",
            "trade_date",
            "target",
            "4 * n_days div 5 AS n_train",
            "n_days - n_train AS n_test",
            "day_number <= n_train AS train",
        )
        .filter(f"n_train >= {min_train_days}")
    )


def training_series(
    book_contracts: DataFrame, crossover_signal: DataFrame, regression_days: DataFrame
) -> DataFrame:
    """Pack each contract's trend returns on its book's training days into a series.

    A contract that trades only on other days yields an empty series, so it still gets a coefficient.
    """
    train_days = regression_days.filter("train")
    eligible_contracts = book_contracts.join(
        train_days.select("book_id").distinct(), "book_id", "left_semi"
    )
    features = (
        fan_out_to_books(eligible_contracts, crossover_signal)
        .join(train_days, ["book_id", "trade_date"], "left")
        .selectExpr(
            "book_id",
            "contract AS series",
            "trade_date",
            "IF(train, signal_rtn, NULL) AS rtn",
        )
    )
    return pack_series(features, ["book_id", "series"], "rtn")


def regression_coefficients(
    tiled: DataFrame,
    regression_days: DataFrame,
    most_tiles: int = 1,
    keep: Transform = lambda df: df,
) -> DataFrame:
    """Fit least-squares weights to the target with no intercept, using the minimum-norm solution if not unique."""
    targets = pack_series(
        regression_days.filter("train"), ["book_id"], "target"
    ).groupBy("book_id")

    def solve(features: DataFrame) -> DataFrame:
        cogrouped = features.groupBy("book_id").cogroup(targets)
        return cogrouped.applyInArrow(
            _fit_least_squares, "book_id bigint, series string, weight double"
        )

    weights = solve_min_norm_weights(tiled, most_tiles, solve, keep)
    return weights.selectExpr("book_id", "series AS contract", "weight AS coefficient")


def evaluate_benchmark_regression(
    coefficients: DataFrame, crossover_signal: DataFrame, regression_days: DataFrame
) -> DataFrame:
    """Join the coefficients to their book's root mean squared error on the held-out test days."""
    errors = (
        fan_out_to_books(coefficients, crossover_signal)
        .join(regression_days.filter("NOT train"), ["book_id", "trade_date"])
        .groupBy("book_id", "trade_date", "n_train", "n_test")
        .agg(expr("max(target) - sum(coefficient * signal_rtn) AS error"))
        .groupBy("book_id", "n_train", "n_test")
        .agg(expr("sqrt(avg(error * error)) AS test_rmse"))
    )
    return coefficients.join(errors, "book_id")


def _compute_book_risk_parity(book: pa.Table) -> pa.Table:
    returns = to_matrix(book, get_distinct_days(book))
    covariance = np.atleast_2d(np.cov(returns - returns[:, :1]))
    eigenvalues = np.linalg.eigvalsh(covariance)
    weights = risk_contributions = np.empty(0)
    if eigenvalues[0] > _ZERO_TOLERANCE * eigenvalues[-1]:
        weights = _solve_risk_parity(covariance)
        risk_contributions = weights * (covariance @ weights)
    return pa.table(
        {
            "book_id": book["book_id"][: len(weights)],
            "contract": book["series"][: len(weights)],
            "n_days": np.full(len(weights), returns.shape[1], dtype=np.int64),
            "weight": weights,
            "risk_share": risk_contributions / risk_contributions.sum(),
            "book_vol": np.full(
                len(weights), np.sqrt(TRADING_DAYS * risk_contributions.sum())
            ),
        }
    )


def _solve_risk_parity(covariance: np.ndarray) -> np.ndarray:
    """Minimise x'Rx / 2 - sum(log x) by damped Newton steps, which converge from any positive start (Spinu, 2013)."""
    vols = np.sqrt(np.diag(covariance))
    correlations = covariance / np.outer(vols, vols)
    x = np.full(len(vols), np.sqrt(len(vols) / correlations.sum()))
    for _ in range(100 * len(vols)):
        gradient = correlations @ x - 1 / x
        step = np.linalg.solve(correlations + np.diag(x**-2), gradient)
        decrement = np.sqrt(abs(gradient @ step))
        x -= step / (1 + decrement)
        if decrement < 1e-6:
            return x / vols / (x / vols).sum()
    raise ArithmeticError("equal-risk weights did not converge")


def _fit_least_squares(book: pa.Table, target: pa.Table) -> pa.Table:
    days = get_distinct_days(target)
    returns = to_matrix(book, days)
    weights = np.zeros(len(book))
    # Skip all-zero series, which would pick up rounding noise. Sort the rest by descending norm so that the result
    # does not depend on row order.
    norms = np.linalg.norm(returns, axis=1)
    nonzero_indices = np.argsort(-norms)[: np.count_nonzero(norms)]
    weights[nonzero_indices] = np.linalg.lstsq(
        returns[nonzero_indices].T, to_matrix(target, days)[0], rcond=_ZERO_TOLERANCE
    )[0]
    return pa.table(
        {"book_id": book["book_id"], "series": book["series"], "weight": weights}
    )
