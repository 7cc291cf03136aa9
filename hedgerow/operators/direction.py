"""Logistic regression on the direction of the next price move, fitted across all contracts and tested year by year.

The models for all test years are trained together with Newton's method. Each iteration runs a single aggregation over
the examples and collects only a few aggregates per year to the driver.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, inline, lag, lit, signum

from hedgerow.functions.series import daily_window
from hedgerow.operators.signals import with_grid_signals
from hedgerow.settings import DEFAULTS, SpanPair

_LOG_LOSS = "greatest(-margin, 0D) + log1p(exp(-abs(margin)))"
_MODELS_SCHEMA = "array<struct<test_year: int, w: array<double>>>"
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-5


def build_training_examples(
    futures_levels: DataFrame, span_pairs: Sequence[SpanPair] = DEFAULTS.grid_pairs
) -> DataFrame:
    """Build one row per contract and day with a price move: its ``year``, direction label ``y`` and features ``x_<n>``.

    ``x_0`` is the constant 1 for the intercept. The other features are the previous day's grid signals.
    """
    signal_columns = [f"signal_{short}_{long}" for short, long in span_pairs]
    return (
        with_grid_signals(futures_levels, span_pairs)
        .withColumn("y", signum(col("px") - lag("px").over(daily_window("contract"))))
        .dropna(subset=[*signal_columns, *(f"lag_{name}" for name in signal_columns)])
        .filter("y <> 0")
        .selectExpr(
            "year(trade_date) AS year",
            "y",
            "1D AS x_0",
            *(f"lag_{name} AS x_{n}" for n, name in enumerate(signal_columns, 1)),
        )
    )


def fit_yearly_models(
    examples: DataFrame,
    span_pairs: Sequence[SpanPair] = DEFAULTS.grid_pairs,
    penalty: float = 0.0005,
    min_train: int = 250,
) -> DataFrame:
    """Fit a model for each test year on all earlier years; return its coefficients and mean train and test log-loss.

    The objective is the mean loss plus ``penalty`` times the squared weights (L2 regularisation). A year is skipped
    unless the earlier years contain at least ``min_train`` examples, including both up and down moves.
    """
    class_counts = examples.groupBy("year").agg(
        expr("count_if(y > 0)"), expr("count_if(y < 0)")
    )
    test_years, train_counts = [], np.zeros(2)
    for year, *year_counts in sorted(class_counts.collect()):
        if train_counts.all() and train_counts.sum() >= min_train:
            test_years.append(year)
        train_counts += year_counts

    models = _fit_logistic_models(
        examples, test_years, np.array([0, *[penalty] * len(span_pairs)])
    )
    coefficient_names = ["intercept", *(f"weight_{short}" for short, _ in span_pairs)]
    return (
        _with_margins(examples, models)
        .filter("year <= test_year")
        .groupBy("test_year")
        .agg(
            expr("count_if(year < test_year) AS n_train"),
            expr("count_if(year = test_year) AS n_test"),
            *(
                expr(f"max(w[{n}]) AS {name}")
                for n, name in enumerate(coefficient_names)
            ),
            expr(f"avg(IF(year < test_year, {_LOG_LOSS}, NULL)) AS train_loss"),
            expr(f"avg(IF(year = test_year, {_LOG_LOSS}, NULL)) AS test_loss"),
        )
    )


def _fit_logistic_models(
    examples: DataFrame, test_years: list[int], penalties: np.ndarray
) -> dict[int, np.ndarray]:
    """Fit one model per test year with Newton's method, halving any step that increases the objective."""
    n_features = len(penalties)
    hessian_indices = list(combinations_with_replacement(range(n_features), 2))
    gradient_exprs = (f"avg(-y * miss * x_{i})" for i in range(n_features))
    hessian_exprs = (
        f"avg(miss * (1 - miss) * x_{i} * x_{j})" for i, j in hessian_indices
    )
    agg_exprs = [
        expr(f"avg({_LOG_LOSS})"),
        expr(f"array({', '.join(gradient_exprs)})"),
        expr(f"array({', '.join(hessian_exprs)})"),
    ]

    candidates = {year: np.zeros(n_features) for year in test_years}
    best_by_year = {}
    converged = {}
    for _ in range(_MAX_ITERATIONS):
        if not candidates:
            return converged
        train_df = _with_margins(examples, candidates).filter("year < test_year")
        by_year = train_df.selectExpr("*", "1 / (1 + exp(margin)) AS miss").groupBy(
            "test_year"
        )
        for year, loss, gradient, hessian_entries in by_year.agg(*agg_exprs).collect():
            weights = candidates.pop(year)
            objective = loss + penalties @ weights**2
            if year in best_by_year and objective > best_by_year[year][0] + 1e-12:
                candidates[year] = (weights + best_by_year[year][1]) / 2
                continue
            hessian = np.empty((n_features, n_features))
            for (i, j), entry in zip(hessian_indices, hessian_entries):
                hessian[i, j] = hessian[j, i] = entry
            step = np.linalg.solve(
                hessian + np.diag(2 * penalties), gradient + 2 * penalties * weights
            )
            best_by_year[year] = objective, weights
            (converged if np.abs(step).max() < _CONVERGENCE_TOLERANCE else candidates)[
                year
            ] = (weights - step)
    raise ArithmeticError("the direction model did not converge")


def _with_margins(examples: DataFrame, models: Mapping[int, np.ndarray]) -> DataFrame:
    """Replicate each example per model, adding ``test_year``, coefficients ``w`` and ``margin`` (score times ``y``)."""
    models_json = json.dumps(
        [{"test_year": year, "w": weights.tolist()} for year, weights in models.items()]
    )
    with_models = examples.select(
        "*", inline(from_json(lit(models_json), _MODELS_SCHEMA))
    )
    feature_columns = [name for name in examples.columns if name.startswith("x_")]
    return with_models.selectExpr(
        "*",
        f"y * ({' + '.join(f'{x} * w[{n}]' for n, x in enumerate(feature_columns))}) AS margin",
    )
