"""Tail risk of each rule's returns, and bootstrap confidence intervals for Sharpe ratio differences.

Both are computed one book at a time in NumPy. A book has one row per rule and day, regardless of its contract count.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hedgerow.settings import TIE_TOLERANCE, TRADING_DAYS

_RETURN_COLUMNS = ["book_id", "hedge_rule", "trade_date", "basis_rtn"]


def tail_risk(rule_basis: DataFrame, window: int = 250, n_worst: int = 3) -> DataFrame:
    """Compute each rule's historical value at risk (VaR) and expected shortfall on days with ``window`` prior days.

    These are the minimum and mean of the ``n_worst`` largest losses in that window; 3 of 250 is about the 99% level.
    A ``breach`` is a loss above the VaR, and ``n_breaches`` counts breaches over the last ``window`` rows.
    """
    schema = (
        "book_id bigint, hedge_rule string, trade_date date, "
        "loss double, value_at_risk double, shortfall double, breach boolean, n_breaches bigint"
    )
    by_rule = rule_basis.select(_RETURN_COLUMNS).groupBy("book_id", "hedge_rule")
    return by_rule.applyInArrow(
        lambda returns: _compute_rolling_tail_risk(returns, window, n_worst), schema
    )


def bootstrap_sharpe_difference(
    common_basis: DataFrame,
    n_resamples: int = 2000,
    block_days: int = 20,
    min_days: int = 60,
) -> DataFrame:
    """Compute each rule's Sharpe ratio minus that of 'match', with a 90% confidence interval and P(difference > 0).

    Uses a circular block bootstrap to preserve serial correlation. All rules in a book share the resampled days, which
    are deterministic per book. An undefined ratio is treated as 0. ``common_basis`` must contain every rule on each
    of its days. Books with fewer than ``min_days`` days are excluded.
    """
    schema = (
        "book_id bigint, hedge_rule string, n_days bigint, "
        "edge double, edge_lo double, edge_hi double, win_share double"
    )
    by_book = common_basis.select(_RETURN_COLUMNS).groupBy("book_id")
    sharpe_diffs = by_book.applyInArrow(
        lambda book: _bootstrap_book(book, n_resamples, block_days), schema
    )
    return sharpe_diffs.filter(f"hedge_rule <> 'match' AND n_days >= {min_days}")


def _compute_rolling_tail_risk(
    returns: pa.Table, window: int, n_worst: int
) -> pa.Table:
    returns = returns.sort_by("trade_date")
    losses = -returns["basis_rtn"].to_numpy()
    lookback_windows = (
        sliding_window_view(losses[:-1], window)
        if len(losses) > window
        else np.empty((0, window))
    )
    tail_losses = np.sort(
        np.partition(lookback_windows, -n_worst, axis=1)[:, -n_worst:], axis=1
    )
    is_breach = losses[window:] - tail_losses[:, 0] > TIE_TOLERANCE
    cum_breaches = np.cumsum(is_breach)
    return pa.table(
        {
            **{name: returns[name][window:] for name in _RETURN_COLUMNS[:3]},
            "loss": losses[window:],
            "value_at_risk": tail_losses[:, 0],
            "shortfall": tail_losses.mean(axis=1),
            "breach": is_breach,
            "n_breaches": cum_breaches
            - np.pad(cum_breaches, (window, 0))[: len(cum_breaches)],
        }
    )


def _bootstrap_book(book: pa.Table, n_resamples: int, block_days: int) -> pa.Table:
    book = book.sort_by([("hedge_rule", "ascending"), ("trade_date", "ascending")])
    rules = pc.unique(book["hedge_rule"])
    returns = book["basis_rtn"].to_numpy().reshape(len(rules), -1)
    n_days = returns.shape[1]
    book_id = book["book_id"][0].as_py()

    original_starts = np.arange(0, n_days, block_days)
    sampled_starts = np.random.default_rng(book_id % 2**64).integers(
        n_days, size=(n_resamples, len(original_starts))
    )
    sharpe_ratios = np.array(
        list(
            map(
                partial(
                    _compute_resampled_sharpe_ratios,
                    np.vstack([original_starts, sampled_starts]),
                    block_days,
                ),
                returns,
            )
        )
    )
    sharpe_diffs = sharpe_ratios - sharpe_ratios[rules.to_pylist().index("match")]
    ci_lower, ci_upper = np.quantile(
        sharpe_diffs[:, 1:], [0.05, 0.95], axis=1, method="inverted_cdf"
    )
    return pa.table(
        {
            "book_id": book["book_id"][: len(rules)],
            "hedge_rule": rules,
            "n_days": np.full(len(rules), n_days),
            "edge": sharpe_diffs[:, 0],
            "edge_lo": ci_lower,
            "edge_hi": ci_upper,
            "win_share": (sharpe_diffs[:, 1:] > TIE_TOLERANCE).mean(axis=1),
        }
    )


def _compute_resampled_sharpe_ratios(
    starts: np.ndarray, block_days: int, returns: np.ndarray
) -> np.ndarray:
    """Compute a Sharpe ratio per row of block starts, pre-aggregating all blocks to avoid materialising resamples."""
    n_days = len(returns)
    blocks = sliding_window_view(
        np.resize(returns, n_days + block_days - 1), block_days
    )
    last_block_days = n_days - block_days * (starts.shape[1] - 1)

    def reduce_per_resample(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        per_block = ufunc.reduce(values, axis=1)[starts]
        per_block[:, -1] = ufunc.reduce(values[:, :last_block_days], axis=1)[
            starts[:, -1]
        ]
        return ufunc.reduce(per_block, axis=1)

    median = np.median(returns)
    mean_offset = reduce_per_resample(np.add, blocks - median) / n_days
    sum_squares = (
        reduce_per_resample(np.add, (blocks - median) ** 2) - n_days * mean_offset**2
    )
    has_variance = (
        reduce_per_resample(np.minimum, blocks)
        < reduce_per_resample(np.maximum, blocks)
    ) & (sum_squares > 0)
    std = np.sqrt(np.where(has_variance, sum_squares, np.inf) / max(n_days - 1, 1))
    return (median + mean_offset) / std * np.sqrt(TRADING_DAYS)
