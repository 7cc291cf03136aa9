"""Book calendars, which define "the previous day" when a book's contracts have different gaps.

A book's calendar is the set of days on which any of its contracts is quoted. Sets of days are combined as bitmasks,
so building a calendar never shuffles daily rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, count, expr, lag, last, struct

from hedgerow.functions.series import preceding_window, daily_window, expanding_window
from hedgerow.operators.blocks import DAY_MASK, PERIOD, expand_to_book_days
from hedgerow.operators.combine import fan_out, fan_out_to_books


def unquoted_days(
    book_contracts: DataFrame, contract_rows: DataFrame, whole_books: bool = False
) -> DataFrame:
    """Return the book calendar days missing from ``contract_rows`` for each contract, from its first row onward.

    See `expand_to_book_days` for ``whole_books``.
    """
    join_calendar = _join_collected_calendar if whole_books else _join_calendar
    quoted_on_or_before_day = "shiftleft(quoted, 63 - day) <> 0"
    return (
        join_calendar(book_contracts, _build_contract_masks(contract_rows))
        .selectExpr("*", "open & ~coalesce(quoted, 0L) AS missing")
        .filter("missing <> 0 AND (started OR quoted <> 0)")
        .selectExpr("*", "explode(sequence(0, 63)) AS day")
        .filter(f"bit_get(missing, day) = 1 AND (started OR {quoted_on_or_before_day})")
        .selectExpr(
            *book_contracts.columns,
            "date_from_unix_date(period * 64 + day) AS trade_date",
        )
    )


def align_to_book_calendar(
    book_contracts: DataFrame,
    contract_rows: DataFrame,
    unquoted_days: DataFrame,
    index_rows: DataFrame | None = None,
    whole_books: bool = False,
    popular: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Align each book's contracts to its calendar. Rows that are not ``quoted`` have null values.

    A plain lag over the result follows the book's calendar. See `expand_to_book_days` for the optional arguments.
    """
    return expand_to_book_days(
        book_contracts,
        contract_rows,
        index_rows,
        unquoted_days,
        whole_books,
        popular,
        **options,
    )


def panel_returns(aligned_returns: DataFrame, fill: bool = True) -> DataFrame:
    """Compute prices and returns across gaps, given `contract_returns` aligned with `align_to_book_calendar`.

    Prices are forward-filled, so an unquoted day has a return of 0 and the next quoted day reflects the full move.
    Without ``fill``, the price is null on an unquoted day, and ``rtn`` is null on that day and the next.
    """
    window = daily_window("book_id", "contract")
    if fill:
        aligned_returns = aligned_returns.withColumn(
            "last_px", last("px", ignorenulls=True).over(expanding_window(window))
        )
        price_exprs = [
            "last_px AS px",
            "IF(quoted, rtn, try_divide(last_px, last_px) - 1) AS rtn",
        ]
    else:
        aligned_returns = aligned_returns.withColumn(
            "was_quoted", lag("quoted").over(window)
        )
        price_exprs = ["px", "IF(was_quoted, rtn, NULL) AS rtn"]
    return aligned_returns.selectExpr(
        "book_id",
        "contract",
        "trade_date",
        "quoted",
        *price_exprs,
        "bps",
        "bps_complete",
    )


def _build_contract_masks(contract_rows: DataFrame) -> DataFrame:
    """Return one row per contract and 64-day ``period``, with a ``quoted`` bitmask of the days that have a row."""
    return contract_rows.groupBy("contract", expr(f"{PERIOD} AS period")).agg(
        expr(f"{DAY_MASK} AS quoted")
    )


def _join_calendar(book_contracts: DataFrame, masks: DataFrame) -> DataFrame:
    """Join each contract to every period of its book's calendar.

    Adds the ``open`` and ``quoted`` day bitmasks, and ``started`` (whether it was quoted in an earlier period).
    """
    calendars = (
        fan_out_to_books(book_contracts, masks)
        .groupBy("book_id", "period")
        .agg(expr("bit_or(quoted) AS open"))
    )
    earlier_periods = preceding_window(
        Window.partitionBy("book_id", "contract").orderBy("period")
    )
    return (
        fan_out(book_contracts, calendars, "book_id")
        .join(masks, ["contract", "period"], "left")
        .withColumn("started", count("quoted").over(earlier_periods) > 0)
    )


def _join_collected_calendar(book_contracts: DataFrame, masks: DataFrame) -> DataFrame:
    """Variant of `_join_calendar` for small books.

    A contract's masks are shuffled to each book as a single row and need no further shuffle.
    """
    book_masks = fan_out(
        book_contracts, masks, "contract", pack=_collect_masks_by_period
    )
    merge_masks_sql = "map_zip_with(so_far, more, (period, a, b) -> coalesce(a, 0L) | coalesce(b, 0L))"
    calendar_sql = f"aggregate(contracts.masks, CAST(map() AS map<int, bigint>), (so_far, more) -> {merge_masks_sql})"
    contract_exprs = [
        "try_element_at(masks, period) AS quoted",
        "first_period < period AS started",
    ]
    return (
        book_masks.groupBy("book_id")
        .agg(
            collect_list(struct(*book_masks.drop("book_id").columns)).alias("contracts")
        )
        .withColumn("calendar", expr(calendar_sql))
        .selectExpr("book_id", "calendar", "inline(contracts)")
        .selectExpr("*", "explode_outer(calendar) AS (period, open)")
        .selectExpr(*book_contracts.columns, "period", "open", *contract_exprs)
    )


def _collect_masks_by_period(masks: DataFrame, *keys: str) -> DataFrame:
    masks_by_period = expr(
        "map_from_entries(collect_list(struct(period, quoted))) AS masks"
    )
    return masks.groupBy(*keys).agg(
        masks_by_period, expr("min(period) AS first_period")
    )
