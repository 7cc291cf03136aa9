"""Daily P&L of the basis trade: long the index, short a future. Transaction costs and financing are excluded.

``spread`` is measured as price change per year of duration, and ``basis_rtn`` in percent terms.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag

from hedgerow.functions.series import daily_window, running_sum, simple_return
from hedgerow.functions.tickers import contract_label_sql
from hedgerow.operators.combine import repartition_by_input_size, union_by_name
from hedgerow.operators.hedges import with_bounded_weights, with_neutral_weights
from hedgerow.settings import DEFAULTS

ADAPTIVE = "Adaptive"

_SAME_DAY_SPREAD = "mbs_bps * mbs_weight - tsy_bps * tsy_weight"
_LAGGED_SPREAD = "mbs_bps * lag_mbs_weight - tsy_bps * lag_tsy_weight"
BASIS_RETURN = "mbs_rtn * mbs_weight - tsy_rtn * tsy_weight AS basis_rtn"


def constant_basis_bps(neutral_hedges: DataFrame) -> DataFrame:
    """Compute the spread from hedging with each fixed contract at the previous day's weights."""
    return neutral_hedges.selectExpr(
        "book_id",
        "contract",
        "trade_date",
        "mbs_bps",
        "tsy_bps",
        f"{_LAGGED_SPREAD} AS spread",
    )


def constant_basis_return(bounded_hedges: DataFrame) -> DataFrame:
    """Compute the return from hedging with each fixed contract at the previous day's bounded weights.

    A row is ``complete`` if the current day's weights are also feasible and the contract's convexity is not null.
    """
    return bounded_hedges.selectExpr(
        "book_id",
        "contract",
        "trade_date",
        "mbs_rtn",
        "tsy_rtn",
        "mbs_rtn * lag_mbs_weight - tsy_rtn * lag_tsy_weight AS basis_rtn",
        "duration_exposure",
        "feasible AND ctd_cnvx IS NOT NULL AS complete",
    ).filter("basis_rtn IS NOT NULL")


def held_matches(matched_legs: DataFrame, futures_panel: DataFrame) -> DataFrame:
    """Compute the spread from holding the previous day's matched contract, at both same-day and lagged weights.

    The lagged weights come from the previous day's match, so only the held contract needs a lookup.
    """
    held_positions = matched_legs.filter("lag_mbs_weight IS NOT NULL").selectExpr(
        "book_id",
        "trade_date",
        "lag_contract AS contract",
        "mod_dur",
        "mbs_bps",
        "lag_mbs_weight",
        "lag_tsy_weight",
    )
    futures = futures_panel.selectExpr(
        "contract", "trade_date", "ctd_dur", "px_bps AS tsy_bps"
    )
    return (
        with_neutral_weights(held_positions.join(futures, ["contract", "trade_date"]))
        .filter("mbs_weight IS NOT NULL")
        .selectExpr(
            "*", f"{_SAME_DAY_SPREAD} AS spread", f"{_LAGGED_SPREAD} AS lag_spread"
        )
    )


def adaptive_basis(held_matches: DataFrame, lag_weights: bool = False) -> DataFrame:
    """Return the spread from always hedging with the previous day's best duration match.

    The default same-day weights introduce look-ahead bias; ``lag_weights`` uses the previous day's weights instead.
    """
    prefix = "lag_" if lag_weights else ""
    value_exprs = (
        f"{prefix}{column} AS {column}"
        for column in ("mbs_weight", "tsy_weight", "spread")
    )
    return held_matches.selectExpr("book_id", "trade_date", "contract", *value_exprs)


def basis_spreads(
    constant_basis_bps: DataFrame, adaptive_basis: DataFrame
) -> DataFrame:
    """Union the fixed and adaptive spreads; ``strategy`` is the contract or 'Adaptive'."""
    columns = ["trade_date", "contract", "spread"]
    # Repartition only the adaptive series, so that fixed series already partitioned by book avoid a shuffle.
    return union_by_name(
        constant_basis_bps.selectExpr(
            "book_id", f"{contract_label_sql(ADAPTIVE)} AS strategy", *columns
        ),
        repartition_by_input_size(adaptive_basis, "book_id").selectExpr(
            "book_id", f"'{ADAPTIVE}' AS strategy", *columns
        ),
    )


def trend_basis(
    weakest_trend: DataFrame,
    books: DataFrame,
    index_returns: DataFrame,
    min_weight: float = DEFAULTS.selected_min_weight,
) -> DataFrame:
    """Compute the return from hedging with the weakest-trending contract.

    The hedge is sized with the duration of the previous selection, even on days when the contract changes.
    """
    legs = (
        weakest_trend.withColumns(
            {
                "sizing_dur": lag("ctd_dur").over(daily_window("book_id")),
                "tsy_rtn": col("rtn"),
            }
        )
        .join(books.select("book_id", "index_code"), "book_id")
        .join(index_returns, ["index_code", "trade_date"])
        .filter("sizing_dur IS NOT NULL AND mbs_rtn IS NOT NULL")
    )
    return with_bounded_weights(
        legs, min_weight, "sizing_dur", "lag_mod_dur"
    ).selectExpr(
        "book_id",
        "trade_date",
        "contract",
        "tsy_rtn",
        "mbs_rtn",
        "feasible",
        "mbs_weight",
        "tsy_weight",
        BASIS_RETURN,
    )


def score_basis(sized_hedges: DataFrame) -> DataFrame:
    """Compute one rule's hedged returns. The index return is taken between consecutive hedged days, across any gap."""
    return sized_hedges.withColumn(
        "mbs_rtn", simple_return("mbs_px", daily_window("book_id"))
    ).selectExpr(
        "book_id", "trade_date", "contract", "mbs_rtn", "tsy_rtn", BASIS_RETURN
    )


def rule_basis(sized_hedges: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute every rule's hedged returns with the same formula, on days with feasible weights and both leg returns."""
    return sized_hedges.selectExpr(
        "book_id",
        "hedge_rule",
        "trade_date",
        "contract",
        "mbs_weight",
        "tsy_weight",
        BASIS_RETURN,
        *extra_columns,
    ).filter("basis_rtn IS NOT NULL")


def blend_basis_and_trend(
    adaptive_basis: DataFrame, trend_portfolio: DataFrame
) -> DataFrame:
    """Compute the daily and cumulative P&L of one unit each of the adaptive basis and the trend portfolio."""
    return (
        adaptive_basis.join(trend_portfolio, ["book_id", "trade_date"])
        .selectExpr(
            "book_id",
            "trade_date",
            "spread AS basis_bps",
            "trend_bps",
            "spread + trend_bps AS blend_bps",
        )
        .withColumn("cum_bps", running_sum(col("blend_bps"), daily_window("book_id")))
    )
