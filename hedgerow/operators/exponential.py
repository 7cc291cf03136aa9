"""Exponentially weighted statistics of daily series, computed with window functions only.

Each statistic is a linear recurrence ``y[t] = decay * y[t - 1] + x[t]``. Dividing each input term by the cumulative
decay turns it into a running sum. The cumulative decay would underflow on a long series, so it is reset in blocks
of a few hundred rows, and the block totals are aggregated into a carry. All windows are partitioned by the
series keys, so any number of spans needs one shuffle and no Python worker.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    lag,
    last,
    lit,
    product,
    row_number,
)

from hedgerow.functions.series import preceding_window, daily_window, expanding_window

# Maximum decay within a block, in orders of magnitude. This leaves ample floating-point range for the values.
_DECADES_PER_BLOCK = 120

# Lower bound on the decay factor, so that it does not underflow to 0 after a very long gap.
_MIN_DECAY = 1e-100


class _Recurrences(NamedTuple):
    """Recurrences sharing a ``decay`` (constant or SQL). ``inflows`` maps each output column to its SQL input term."""

    decay: float | str
    inflows: Mapping[str, str]


def smoothing_factor(span: int) -> float:
    """Return alpha, the weight of the latest value in an exponential mean. At span 1 the mean equals that value."""
    if span < 1:
        raise ValueError(f"a span must be at least 1, not {span}")
    return 2 / (span + 1)


def with_exponential_means(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    spans: Sequence[int],
    deviation_spans: Sequence[int] = (),
    seed: str | None = None,
) -> DataFrame:
    """Add exponentially weighted statistics of ``value_col``, which must have no nulls, to each series.

    ``mean_<span>`` starts at the first value and then moves towards each new one by the smoothing factor.
    ``excess_<span>`` is the value minus that mean. It is the quantity actually accumulated, so it is exactly 0 until
    the value first changes and stays accurate while the value is stale. Each of ``deviation_spans`` also gets
    ``deviation_<span>``, the bias-corrected standard deviation under the same weights, null on the first row.

    The ``memory`` struct holds the state needed to compute later rows. To resume a series at any row, pass that
    row's state in the column named by ``seed``, which must be null on all later rows.
    """
    spans = sorted({*spans, *deviation_spans})
    deviation_spans = sorted(set(deviation_spans))

    def build_input_term(name: str, default_expr: str) -> dict[str, str]:
        return {
            name: f"coalesce({seed}.{name}, {default_expr})" if seed else default_expr
        }

    excesses, variances, output_exprs = {}, {}, []
    for span in spans:
        alpha = smoothing_factor(span)
        excess_col = f"excess_{span}"
        variance_col = f"variance_{span}"
        excesses[span] = _Recurrences(
            1 - alpha,
            build_input_term(excess_col, f"{1 - alpha}D * ({value_col} - _previous)"),
        )
        output_exprs += [excess_col, f"{value_col} - {excess_col} AS mean_{span}"]
        if span in deviation_spans:
            # Every term is a square, so there is no cancellation however far the series drifts from its first value.
            variances[span] = _Recurrences(
                1 - alpha,
                build_input_term(
                    variance_col,
                    f"try_divide({alpha}D, {1 - alpha}D) * {excess_col} * {excess_col}",
                ),
            )
            one_minus_squared_weights = (
                f"{1 - alpha / (2 - alpha)}D * (1 - pow({1 - alpha}D, 2 * _n_before))"
            )
            output_exprs.append(
                f"sqrt(try_divide({variance_col}, {one_minus_squared_weights})) AS deviation_{span}"
            )
    state_cols = [
        name
        for recurrence in (*excesses.values(), *variances.values())
        for name in recurrence.inflows
    ]
    output_exprs.append(
        f"struct(_n_before AS n_before, {', '.join(state_cols)}) AS memory"
    )

    series_window = daily_window(*keys)
    row_offset = (
        coalesce(
            first(f"{seed}.n_before").over(expanding_window(series_window)), lit(0)
        )
        if seed
        else lit(0)
    )
    helper_cols = {
        "_step": row_number().over(series_window) - 1,
        "_previous": lag(value_col).over(series_window),
        "_skipped": row_offset,
    }
    solved_df = _solve_recurrences(
        _solve_recurrences(df.withColumns(helper_cols), keys, excesses), keys, variances
    )
    return solved_df.selectExpr("*", "_step + _skipped AS _n_before").selectExpr(
        *df.columns, *output_exprs
    )


def with_normalised_mean(
    df: DataFrame, keys: Sequence[str], value_col: str, span: int
) -> DataFrame:
    """Add ``mean_<span>``, the exponentially weighted sum of all values so far divided by the total weight.

    Unlike `with_exponential_means`, this gives the first value no extra weight. ``value_col`` must have no nulls.
    """
    alpha = smoothing_factor(span)
    numbered_df = df.withColumn("_step", row_number().over(daily_window(*keys)) - 1)
    solved_df = _solve_recurrences(
        numbered_df, keys, {span: _Recurrences(1 - alpha, {"_total": value_col})}
    )
    return solved_df.selectExpr(
        *df.columns,
        f"_total * {alpha}D / (1 - pow({1 - alpha}D, _step + 1)) AS mean_{span}",
    )


def with_forward_filled_means(
    df: DataFrame, keys: Sequence[str], value_col: str, spans: Iterable[int]
) -> DataFrame:
    """Add ``mean_<span>``, an exponential mean of the nullable column ``value_col``.

    The mean is null before the first value. It is forward-filled over null rows while its weight keeps decaying, so
    the longer the gap, the more weight the next value gets.
    """
    series_window = daily_window(*keys)
    numbered_df = df.withColumn("_step", row_number().over(series_window) - 1)
    last_non_null_step = expr(f"max(IF({value_col} IS NULL, NULL, _step))").over(
        preceding_window(series_window)
    )
    gaps_df = numbered_df.withColumn("_gap", col("_step") - last_non_null_step)

    recurrences, output_exprs = {}, []
    for span in spans:
        alpha = smoothing_factor(span)
        mean_col = f"mean_{span}"
        if span == 1:
            gaps_df = gaps_df.withColumn(
                mean_col,
                last(value_col, ignorenulls=True).over(expanding_window(series_window)),
            )
            output_exprs.append(mean_col)
            continue
        old_weight = f"pow({1 - alpha}D, _gap)"
        decay = (
            f"CASE WHEN {value_col} IS NULL OR _gap IS NULL THEN 1D WHEN _gap = 1 THEN {1 - alpha}D "
            f"ELSE greatest({old_weight} / ({old_weight} + {alpha}D), {_MIN_DECAY}D) END"
        )
        new_weight = f"CASE WHEN _gap IS NULL THEN 1D WHEN _gap = 1 THEN {alpha}D ELSE {alpha}D / ({old_weight} + {alpha}D) END"
        recurrences[span] = _Recurrences(
            decay, {mean_col: f"{value_col} * {new_weight}"}
        )
        output_exprs.append(
            f"IF({value_col} IS NULL AND _gap IS NULL, NULL, {mean_col}) AS {mean_col}"
        )
    return _solve_recurrences(gaps_df, keys, recurrences).selectExpr(
        *df.columns, *output_exprs
    )


def _solve_recurrences(
    df: DataFrame, keys: Sequence[str], by_span: Mapping[int, _Recurrences]
) -> DataFrame:
    """Add one column per recurrence, with an initial value of 0.

    ``_step`` must be the zero-based row number within each series. Null input terms are treated as 0.
    """
    if 1 in by_span:
        df = df.selectExpr(
            "*",
            *(
                f"coalesce({input_expr}, 0D) AS {name}"
                for name, input_expr in by_span[1].inflows.items()
            ),
        )
        by_span = {
            span: recurrences for span, recurrences in by_span.items() if span > 1
        }
    if not by_span:
        return df
    block_size = int(
        _DECADES_PER_BLOCK / -math.log10(1 - smoothing_factor(min(by_span)))
    )
    block_window = expanding_window(daily_window(*keys, "_block"))
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    scales, sums, output_exprs = {}, {}, []
    for span, (decay, input_exprs) in by_span.items():
        scale_col = f"_scale_{span}"
        if isinstance(decay, str):
            scales[scale_col] = product(expr(decay)).over(block_window)
        else:
            scales[scale_col] = expr(f"pow({decay}D, _step % {block_size} + 1)")
        for name, input_expr in input_exprs.items():
            sum_col = f"_sum_{name}"
            sums[sum_col] = expr(
                f"sum(coalesce(({input_expr}) / {scale_col}, 0D))"
            ).over(block_window)
            carry_expr = f"aggregate(_ends, 0D, (carry, block) -> block.{scale_col} * (carry + block.{sum_col}))"
            output_exprs.append(
                f"{scale_col} * (IF(_block = 0, 0D, {carry_expr}) + {sum_col}) AS {name}"
            )

    block_end_expr = f"IF(_step % {block_size} = {block_size - 1}, struct({', '.join([*scales, *sums])}), NULL)"
    return (
        df.withColumn("_block", expr(f"_step div {block_size}"))
        .withColumns(scales)
        .withColumns(sums)
        .withColumn(
            "_ends", expr(f"collect_list({block_end_expr})").over(prior_blocks_window)
        )
        .selectExpr(*df.columns, *output_exprs)
    )
