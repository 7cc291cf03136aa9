"""Duration-neutral sizing of a long index position against a short future.

A legs DataFrame has one row per book, contract and day, with the values of both sides of the hedge.
See `expand_to_book_days` for ``whole_books`` and ``popular``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lag

from hedgerow.functions.series import daily_window
from hedgerow.operators.blocks import expand_to_book_days
from hedgerow.settings import BOUND_TOLERANCE, DEFAULTS

SQUARED_GAP = "(ctd_dur - mod_dur) * (ctd_dur - mod_dur)"

_LEG_COLUMNS = ["book_id", "contract", "trade_date", "mod_dur", "ctd_dur"]
_WEIGHT_COLUMNS = ["mbs_weight", "tsy_weight", "lag_mbs_weight", "lag_tsy_weight"]


def bps_legs(
    book_contracts: DataFrame,
    futures_panel: DataFrame,
    index_series: DataFrame,
    whole_books: bool = False,
) -> DataFrame:
    """Return the durations and duration-scaled changes of both legs on their common days."""
    futures_df = futures_panel.selectExpr(
        "contract", "trade_date", "ctd_dur", "px_bps AS tsy_bps"
    )
    indices_df = index_series.selectExpr(
        "index_code", "trade_date", "mod_dur", "px_bps AS mbs_bps"
    )
    return (
        expand_to_book_days(
            book_contracts, futures_df, indices_df, whole_books=whole_books
        )
        .filter("indexed")
        .drop("indexed")
    )


def return_legs(
    book_contracts: DataFrame,
    contract_returns: DataFrame,
    index_returns: DataFrame,
    whole_books: bool = False,
    popular: Sequence[str] | None = None,
) -> DataFrame:
    """Return the durations and percent returns of both legs on their common days."""
    futures_df = contract_returns.selectExpr(
        "contract", "trade_date", "ctd_dur", "ctd_cnvx", "rtn AS tsy_rtn"
    )
    legs_df = expand_to_book_days(
        book_contracts,
        futures_df,
        index_returns,
        whole_books=whole_books,
        popular=popular,
    )
    return legs_df.filter("indexed").drop("indexed")


def with_neutral_weights(
    df: DataFrame, hedge_dur_col: str = "ctd_dur", index_dur_col: str = "mod_dur"
) -> DataFrame:
    """Add duration-neutral ``mbs_weight`` and ``tsy_weight`` that sum to 1, or nulls if there is no solution."""
    weight_expr = f"try_divide({hedge_dur_col}, {hedge_dur_col} + {index_dur_col})"
    return df.selectExpr(
        "*", f"{weight_expr} AS mbs_weight", f"1 - {weight_expr} AS tsy_weight"
    )


def with_bounded_weights(
    df: DataFrame,
    min_weight: float,
    hedge_dur_col: str = "ctd_dur",
    index_dur_col: str = "mod_dur",
) -> DataFrame:
    """Add weights as in `with_neutral_weights`, requiring each to lie in [``min_weight``, 1].

    The two equality constraints determine the weights, so there is nothing to optimise. If a bound is violated,
    ``feasible`` is false and the weights are null. Clamping them would leave duration unhedged.
    """
    in_bounds = f"BETWEEN {min_weight - BOUND_TOLERANCE}D AND {1 + BOUND_TOLERANCE}D"
    is_feasible = f"coalesce(mbs_weight {in_bounds} AND tsy_weight {in_bounds}, false)"
    return with_neutral_weights(df, hedge_dur_col, index_dur_col).selectExpr(
        *df.columns,
        f"{is_feasible} AS feasible",
        f"IF({is_feasible}, mbs_weight, NULL) AS mbs_weight",
        f"IF({is_feasible}, tsy_weight, NULL) AS tsy_weight",
    )


def with_lagged_weights(df: DataFrame, *keys: str) -> DataFrame:
    """Add the previous row's weights within each series identified by ``keys``."""
    lagged_df = df.withColumn(
        "lag_mbs_weight", lag("mbs_weight").over(daily_window(*keys))
    )
    return lagged_df.selectExpr("*", "1 - lag_mbs_weight AS lag_tsy_weight")


def neutral_hedges(legs: DataFrame) -> DataFrame:
    """Add current and lagged unbounded weights to the legs, dropping rows where either is null."""
    weighted_df = with_lagged_weights(with_neutral_weights(legs), "book_id", "contract")
    return weighted_df.filter("mbs_weight IS NOT NULL AND lag_mbs_weight IS NOT NULL")


def bounded_hedges(
    legs: DataFrame, min_weight: float = DEFAULTS.fixed_min_weight
) -> DataFrame:
    """Add bounded weights to all legs, along with the residual duration under the lagged and current weights."""
    return with_lagged_weights(
        with_bounded_weights(legs, min_weight), "book_id", "contract"
    ).selectExpr(
        "*",
        "lag_mbs_weight * mod_dur - lag_tsy_weight * ctd_dur AS duration_exposure",
        "mbs_weight * mod_dur - tsy_weight * ctd_dur AS duration_check",
    )


def hedge_weights(neutral_hedges: DataFrame) -> DataFrame:
    """Select the durations and weights from `neutral_hedges`."""
    return neutral_hedges.select(*_LEG_COLUMNS, *_WEIGHT_COLUMNS)


def bounded_hedge_weights(bounded_hedges: DataFrame) -> DataFrame:
    """Select the durations, weights and exposures from `bounded_hedges`."""
    return bounded_hedges.select(
        *_LEG_COLUMNS,
        "feasible",
        *_WEIGHT_COLUMNS,
        "duration_exposure",
        "duration_check",
    )


def duration_gap(legs: DataFrame) -> DataFrame:
    """Compute the squared same-day gap between contract and index duration, and its logarithm (null at 0)."""
    return legs.filter("ctd_dur IS NOT NULL").selectExpr(
        "book_id",
        "contract",
        "trade_date",
        "ctd_dur",
        "mod_dur",
        f"{SQUARED_GAP} AS gap",
        "ln(gap) AS log_gap",
    )


def sized_hedges(
    choices: DataFrame, min_weight: float = DEFAULTS.selected_min_weight
) -> DataFrame:
    """Filter `rule_choices` to quoted rows with both lagged durations and add bounded weights based on them."""
    eligible_df = choices.filter(
        "quoted AND lag_ctd_dur IS NOT NULL AND lag_mod_dur IS NOT NULL"
    )
    return with_bounded_weights(
        eligible_df.withColumnRenamed("rtn", "tsy_rtn"),
        min_weight,
        "lag_ctd_dur",
        "lag_mod_dur",
    )


def selected_hedge_weights(sized_hedges: DataFrame) -> DataFrame:
    """Select the weights from a single rule's `sized_hedges`."""
    return sized_hedges.select(
        "book_id", "trade_date", "contract", "feasible", "mbs_weight", "tsy_weight"
    )


def build_hedge_sheet(
    matched_contract: DataFrame, hedge_weights: DataFrame
) -> DataFrame:
    """Build each book's daily target position: the matched contract, a contract switch flag and the weights."""
    weights_df = hedge_weights.select(
        "book_id", "trade_date", "contract", "mbs_weight", "tsy_weight"
    )
    choices = matched_contract.selectExpr(
        "book_id", "trade_date", "contract", "contract <> lag_contract AS switched"
    )
    return choices.join(weights_df, ["book_id", "trade_date", "contract"], "left")
