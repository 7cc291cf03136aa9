"""Cumulative strategy P&L over the full sample (each strategy's own days) and the common sample (days shared by all).

Contracts start on different dates, so only the common sample compares them fairly. With ``whole_books``, a comparison
processes each book in one task and shuffles its rows at most once; use it only for books known to be small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hedgerow.functions.series import daily_window, compounded, running_sum
from hedgerow.functions.tickers import contract_label_sql
from hedgerow.operators.combine import repartition_by_input_size
from hedgerow.operators.ranking import BOOK_DAY_KEY, OVER_BOOK_DAY

SIGNAL = "signal"

# Percent returns are compounded; duration-scaled changes are summed.
_ACCUMULATOR_BY_UNIT = {"rtn": compounded, "bps": running_sum}


def cumulative_spread(basis_spreads: DataFrame) -> DataFrame:
    """Add the running sum of each strategy's spreads. It does not reset after a gap or when the contract changes."""
    return basis_spreads.withColumn(
        "cum_spread", running_sum(col("spread"), daily_window("book_id", "strategy"))
    )


def cumulative_basis(constant_basis_return: DataFrame) -> DataFrame:
    """Compound each fixed contract's ``complete`` returns over the full and common samples."""
    fixed_df = constant_basis_return.filter("complete").selectExpr(
        *BOOK_DAY_KEY, "contract", "basis_rtn AS rtn"
    )
    flagged_df = fixed_df.join(
        flag_common_days(fixed_df, ["rtn"]), BOOK_DAY_KEY, "left"
    )
    return _with_cumulative_totals(flagged_df, "contract", ["rtn"]).selectExpr(
        "book_id",
        "contract",
        "trade_date",
        "rtn_full AS cum_full",
        "rtn_common AS cum_common",
    )


def basis_comparison(
    constant_basis_return: DataFrame,
    selected_basis: DataFrame,
    label: str = SIGNAL,
    whole_books: bool = False,
) -> DataFrame:
    """Compound the basis returns of a rule (named ``label``) and every fixed contract, on days in both tables."""
    fixed_df = constant_basis_return.selectExpr(
        *BOOK_DAY_KEY, "contract", "basis_rtn AS rtn"
    )
    selected_df = selected_basis.selectExpr(*BOOK_DAY_KEY, "basis_rtn AS rtn")
    return (
        _compare_strategies(fixed_df, selected_df, ["rtn"], label, whole_books)
        .filter("rtn IS NOT NULL")
        .selectExpr(
            "book_id",
            "strategy",
            "trade_date",
            "rtn AS basis_rtn",
            "rtn_full AS cum_full",
            "rtn_common AS cum_common",
        )
    )


def short_leg_comparison(
    panel_returns: DataFrame,
    selected_returns: DataFrame,
    bps: str = "bps",
    common_only: bool = False,
    whole_books: bool = False,
) -> DataFrame:
    """Compute the P&L of shorting the selected contract (strategy 'signal') and each fixed contract.

    Only days with a selection are included. P&L is reported in two units: 'rtn', and 'bps', read from the column
    named by ``bps`` in both tables. ``common_only`` restricts rows and totals to the common sample.
    """
    short_pnl_exprs = ["-rtn AS rtn", f"-{bps} AS bps"]
    fixed_df = panel_returns.selectExpr(*BOOK_DAY_KEY, "contract", *short_pnl_exprs)
    selected_df = selected_returns.selectExpr(*BOOK_DAY_KEY, *short_pnl_exprs)
    unit_structs = ", ".join(
        f"struct('{unit}' AS unit, {unit} AS pnl, {unit}_full AS cum_full, {unit}_common AS cum_common)"
        for unit in _ACCUMULATOR_BY_UNIT
    )
    totals = ["cum_common AS cum_pnl"] if common_only else ["cum_full", "cum_common"]
    return (
        _compare_strategies(
            fixed_df,
            selected_df,
            list(_ACCUMULATOR_BY_UNIT),
            SIGNAL,
            whole_books,
            common_only,
        )
        .selectExpr("*", f"inline(array({unit_structs}))")
        .filter("cum_common IS NOT NULL" if common_only else "pnl IS NOT NULL")
        .selectExpr("book_id", "unit", "strategy", "trade_date", "pnl", *totals)
    )


def flag_common_days(df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return one row per book and day, with an ``all_<column>`` flag for each value column.

    The flag is true if every contract that ever has a non-null value in that column has one on that day.
    """
    contract_counts = (
        df.groupBy("book_id", "contract")
        .agg(*(expr(f"max({column}) AS {column}") for column in value_columns))
        .groupBy("book_id")
        .agg(*(expr(f"count({column}) AS ever_{column}") for column in value_columns))
    )
    return (
        df.groupBy(*BOOK_DAY_KEY)
        .agg(*(expr(f"count({column}) AS today_{column}") for column in value_columns))
        .join(contract_counts, "book_id", "left")
        .selectExpr(
            *BOOK_DAY_KEY,
            *(
                f"today_{column} = ever_{column} AS all_{column}"
                for column in value_columns
            ),
        )
    )


def _compare_strategies(
    fixed: DataFrame,
    chosen: DataFrame,
    units: Sequence[str],
    label: str,
    whole_books: bool,
    common_only: bool = False,
) -> DataFrame:
    """Combine both tables into labelled strategies with cumulative totals, keeping only days present in both."""
    flagged_df = (
        _flag_common_days_by_window if whole_books else _flag_common_days_by_join
    )(fixed, chosen, units)
    if common_only:
        flagged_df = flagged_df.filter(" OR ".join(f"all_{unit}" for unit in units))
    strategy = expr(f"IF(contract IS NULL, '{label}', {contract_label_sql(label)})")
    return _with_cumulative_totals(
        flagged_df.withColumn("strategy", strategy), "strategy", units
    )


def _flag_common_days_by_window(
    fixed: DataFrame, chosen: DataFrame, units: Sequence[str]
) -> DataFrame:
    """Return the same rows as `_flag_common_days_by_join`, using window functions over each book."""
    combined_df = repartition_by_input_size(fixed, "book_id").unionByName(
        repartition_by_input_size(chosen, "book_id"), allowMissingColumns=True
    )
    in_both = f"bool_or(contract IS NULL) {OVER_BOOK_DAY} AND bool_or(contract IS NOT NULL) {OVER_BOOK_DAY}"
    contract_count_template = (
        "size(collect_set(IF({} IS NULL, NULL, contract)) OVER (PARTITION BY book_id))"
    )
    daily_count_exprs = (
        f"count({unit}) {OVER_BOOK_DAY} AS today_{unit}" for unit in units
    )
    return (
        combined_df.selectExpr("*", f"{in_both} AS in_both", *daily_count_exprs)
        .selectExpr(
            "*",
            *(
                f"today_{unit} = {contract_count_template.format(unit)} + 1 AS all_{unit}"
                for unit in units
            ),
        )
        .filter("in_both")
    )


def _flag_common_days_by_join(
    fixed: DataFrame, chosen: DataFrame, units: Sequence[str]
) -> DataFrame:
    """Union both tables, keeping only days present in both, and flag common-sample days with ``all_<unit>``.

    Rows from ``chosen`` have a null contract.
    """
    day_flags = (
        flag_common_days(fixed, units)
        .join(chosen, BOOK_DAY_KEY)
        .selectExpr(
            *BOOK_DAY_KEY,
            *(f"all_{unit} AND {unit} IS NOT NULL AS all_{unit}" for unit in units),
        )
    )
    return fixed.unionByName(chosen, allowMissingColumns=True).join(
        day_flags, BOOK_DAY_KEY
    )


def _with_cumulative_totals(
    df: DataFrame, strategy_column: str, units: Sequence[str]
) -> DataFrame:
    """Add ``<unit>_full`` and ``<unit>_common``; the latter is null outside the common sample."""
    window = daily_window("book_id", strategy_column)
    totals = {}
    for unit in units:
        totals[f"{unit}_full"] = _ACCUMULATOR_BY_UNIT[unit](expr(unit), window)
        totals[f"{unit}_common"] = _ACCUMULATOR_BY_UNIT[unit](
            expr(f"IF(all_{unit}, {unit}, NULL)"), window
        )
    return df.withColumns(totals)
