"""Daily tables of futures, indices and auxiliary series, built from normalised quotes.

There are two kinds of table. `futures_panel` and `index_series` keep only complete days and include duration-scaled
changes. `futures_levels` and `index_levels` contain levels only, for analyses based on percent returns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lag

from hedgerow.functions.series import preceding_window, daily_window, simple_return
from hedgerow.functions.tickers import (
    CONVEXITY_FIELD,
    DURATION_FIELD,
    INDEX_SUFFIXES,
    index_code,
    ticker_root,
)
from hedgerow.operators.combine import repartition_by_input_size
from hedgerow.operators.quotes import get_daily_closes

# Map each column of the daily tables to the predicate that selects its quotes.
PRICE_FIELDS = {"px": "feed = 'futures_prices'"}
RISK_FIELDS = {
    "ctd_dur": f"field_name = '{DURATION_FIELD}'",
    "ctd_cnvx": f"field_name = '{CONVEXITY_FIELD}'",
}
FUTURES_FIELDS = PRICE_FIELDS | RISK_FIELDS
INDEX_FIELDS = {
    name: f"feed = 'index_quotes' AND endswith(ticker_root, '{suffix}')"
    for name, suffix in INDEX_SUFFIXES.items()
}

_RETURN_EXPR = "try_divide(px, lag_px) - 1 AS rtn"


def futures_panel(ticker_closes: DataFrame) -> DataFrame:
    """Return price, duration, convexity and changes per contract and day, from `get_daily_closes` by full ticker.

    A price is used only if the same full ticker has both risk fields that day. A contract's first day and days
    with a zero divisor are dropped, but still provide the lagged price for the next day.
    """
    # Deduplicate by ticker root and day, keeping the ticker with the latest price quote.
    latest_quotes = expr(f"max(struct({', '.join(FUTURES_FIELDS)})) AS latest")
    latest_df = (
        ticker_closes.dropna()
        .groupBy("trade_date", ticker_root().alias("contract"))
        .agg(latest_quotes)
    )
    daily_df = _select_quote_values(
        latest_df.select("contract", "trade_date", "latest.*"),
        "contract",
        FUTURES_FIELDS,
    )
    return _with_changes(
        repartition_by_input_size(daily_df, "contract"), "contract", "ctd_dur"
    ).dropna()


def index_series(index_quotes: DataFrame) -> DataFrame:
    """Return level, duration, spread and changes per index and day.

    Incomplete days are dropped after differencing, so a missing level also removes the following day.
    """
    return _with_changes(
        _get_daily_index_values(index_quotes), "index_code", "mod_dur"
    ).dropna()


def misc_series(aux_quotes: DataFrame) -> DataFrame:
    """Return the daily close of every trend benchmark, volatility index and mortgage rate."""
    closes_df = get_daily_closes(
        aux_quotes, ["ticker_root"], {"close": "feed = 'aux_quotes'"}
    )
    return closes_df.selectExpr(
        "ticker_root AS series", "trade_date", "close.quote_value"
    )


def futures_levels(root_closes: DataFrame, book_contracts: DataFrame) -> DataFrame:
    """Return price, duration and convexity for the contracts in ``book_contracts``, from `get_daily_closes` by root.

    A day needs a price and either risk field. Rows are clustered by contract so consumers can reduce them map-side.
    """
    daily_df = _select_quote_values(
        root_closes, "ticker_root AS contract", FUTURES_FIELDS
    )
    valid_df = daily_df.filter(
        "px IS NOT NULL AND coalesce(ctd_dur, ctd_cnvx) IS NOT NULL"
    )
    matched_df = repartition_by_input_size(valid_df, "contract").join(
        book_contracts.select("contract").distinct(), "contract", "left_semi"
    )
    return matched_df.sortWithinPartitions("contract", "trade_date")


def index_levels(index_quotes: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Return level, duration and spread per index, on the days that have all three.

    Columns in ``without`` are dropped and their values are not shuffled, but a day must still have them to be kept.
    """
    return _get_daily_index_values(index_quotes, without).dropna().drop(*without)


def contract_returns(futures_levels: DataFrame) -> DataFrame:
    """Add each contract's returns since its previous row to `futures_levels`.

    ``rtn`` is the simple return and ``bps`` is the price change divided by duration. ``bps_complete`` measures the
    change since the last row with a non-null duration.
    """
    contract_window = daily_window("contract")
    lagged_prices = {
        "lag_px": lag("px").over(contract_window),
        "complete_px": expr("last(IF(ctd_dur IS NULL, NULL, px), true)").over(
            preceding_window(contract_window)
        ),
    }
    return futures_levels.withColumns(lagged_prices).selectExpr(
        *futures_levels.columns,
        _RETURN_EXPR,
        "try_divide(px - lag_px, ctd_dur) AS bps",
        "try_divide(px - complete_px, ctd_dur) AS bps_complete",
    )


def encode_returns_as_prices(contract_returns: DataFrame) -> DataFrame:
    """Replace ``rtn`` with the lagged price in every row of `contract_returns`, making the rows cheaper to replicate.

    Returns do not compress. Prices within a block of days do, and the lagged prices only repeat them. A step
    that only checks whether a return exists can read ``has_rtn``, in which case no prices are replicated.
    """
    flagged_df = repartition_by_input_size(contract_returns, "contract").selectExpr(
        "*", "rtn IS NOT NULL AS has_rtn"
    )
    return flagged_df.withColumn(
        "rtn", lag("px").over(daily_window("contract"))
    ).withColumnRenamed("rtn", "lag_px")


def decode_returns_from_prices(encoded_returns: DataFrame) -> DataFrame:
    """Invert `encode_returns_as_prices` row by row, restoring bit-identical returns."""
    return encoded_returns.selectExpr(
        *(
            _RETURN_EXPR if name == "lag_px" else name
            for name in encoded_returns.columns
        )
    )


def index_returns(index_levels: DataFrame) -> DataFrame:
    """Return each index's level, duration, lagged duration and return since its previous row."""
    index_window = daily_window("index_code")
    return index_levels.withColumns(
        {
            "lag_mod_dur": lag("mod_dur").over(index_window),
            "mbs_rtn": simple_return("px", index_window),
        }
    ).selectExpr(
        "index_code", "trade_date", "px AS mbs_px", "mod_dur", "lag_mod_dur", "mbs_rtn"
    )


def _select_quote_values(
    closes: DataFrame,
    key_expr: str,
    fields: dict[str, str],
    flag_cols: Sequence[str] = (),
) -> DataFrame:
    value_exprs = (
        name if name in flag_cols else f"{name}.quote_value AS {name}"
        for name in fields
    )
    return closes.selectExpr(key_expr, "trade_date", *value_exprs)


def _get_daily_index_values(
    index_quotes: DataFrame, flag_cols: Sequence[str] = ()
) -> DataFrame:
    valid_df = index_quotes.filter(~col("ticker_root").isin(*INDEX_SUFFIXES.values()))
    closes_df = get_daily_closes(
        valid_df.withColumn("index_code", index_code()),
        ["index_code"],
        INDEX_FIELDS,
        flag_cols,
    )
    return _select_quote_values(closes_df, "index_code", INDEX_FIELDS, flag_cols)


def _with_changes(df: DataFrame, key: str, duration_col: str) -> DataFrame:
    return df.withColumn("lag_px", lag("px").over(daily_window(key))).selectExpr(
        *df.columns,
        "px - lag_px AS px_diff",
        "try_divide(px, lag_px) - 1 AS px_rtn",
        f"try_divide(px - lag_px, {duration_col}) AS px_bps",
    )
