"""Join the daily series of a book's contracts with the daily series of its index.

Books share series, so the replicated rows far outnumber the source quotes. Series are therefore shuffled in 64-day
blocks (a bitmask of days plus one array per column) and only exploded into daily rows in the task that uses them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hedgerow.operators.combine import fan_out, repartition_by_input_size

PERIOD = "shiftright(unix_date(trade_date), 6)"
DAY_MASK = "bit_or(shiftleft(1L, unix_date(trade_date) & 63))"


def expand_to_book_days(
    book_contracts: DataFrame,
    contract_rows: DataFrame,
    index_rows: DataFrame | None = None,
    unquoted_days: DataFrame | None = None,
    whole_books: bool = False,
    popular: Sequence[str] | None = None,
    within_index: bool = False,
    n_tasks: int = 1,
) -> DataFrame:
    """Replicate each contract's rows for every book that lists it. Each series must have at most one row per day.

    With ``index_rows``, each row also gets that day's values for the book's index, null unless ``indexed`` is true.
    With ``unquoted_days``, those days are added as rows with ``quoted`` set to false and null contract values.

    ``whole_books`` partitions the result by book, so that later per-book steps avoid another shuffle; use it only
    for books known to be small. The books are distributed across at least ``n_tasks`` partitions.

    ``popular`` names the hot contracts (those listed by many books), if known. Only their copies are then distributed
    across tasks. The other contracts' rows are replicated without a shuffle if `repartition_by_input_size` has
    already partitioned them by contract.

    ``within_index`` is for steps that read only ``indexed`` rows and the row preceding each. It prunes any other
    contract blocks outside the date range of the book's index.
    """
    value_columns = _value_columns(contract_rows, "contract")
    flag_columns = []
    if within_index and index_rows is not None:
        listings = book_contracts.join(_index_periods(index_rows), "index_code")
        blocks = (
            _build_contract_blocks(
                listings, contract_rows, popular, whole_books, _to_linked_blocks
            )
            .filter(
                "_period <= _last_period AND (_next_period IS NULL OR _next_period >= _first_period)"
            )
            .drop("_first_period", "_last_period", "_next_period")
        )
    else:
        blocks = _build_contract_blocks(
            book_contracts, contract_rows, popular, whole_books, _to_blocks
        )
    if unquoted_days is not None:
        gap_blocks = _to_blocks(unquoted_days, *book_contracts.columns).selectExpr(
            "*", "false AS quoted"
        )
        blocks = blocks.selectExpr("*", "true AS quoted").unionByName(
            gap_blocks, allowMissingColumns=True
        )
        flag_columns.append("quoted")
    if index_rows is not None:
        books = book_contracts.select("book_id", "index_code").distinct()
        blocks = blocks.unionByName(
            fan_out(books, index_rows, "index_code", pack=_to_blocks),
            allowMissingColumns=True,
        )
    if whole_books:
        blocks = repartition_by_input_size(blocks, "book_id", n_tasks=n_tasks)

    select_exprs = [
        *(_value_on_day_sql(column, "_days") for column in value_columns),
        *flag_columns,
    ]
    if index_rows is not None:
        index_columns = _value_columns(index_rows, "index_code")
        blocks = _attach_index_blocks(blocks, index_columns)
        select_exprs += [
            *(_value_on_day_sql(column, "_index_days") for column in index_columns),
            f"{_has_day_sql('_index_days')} AS indexed",
        ]
    return (
        blocks.selectExpr("*", "explode(sequence(0, 63)) AS _day")
        .filter(_has_day_sql("_days"))
        .selectExpr(
            *book_contracts.columns,
            "date_from_unix_date(_period * 64 + _day) AS trade_date",
            *select_exprs,
        )
    )


def _build_contract_blocks(
    book_contracts: DataFrame,
    contract_rows: DataFrame,
    popular: Sequence[str] | None,
    whole_books: bool,
    pack: Callable[..., DataFrame],
) -> DataFrame:
    if popular is None:
        return fan_out(book_contracts, contract_rows, "contract", pack)
    is_popular = col("contract").isin(*popular)
    packed_series = pack(
        repartition_by_input_size(contract_rows, "contract"), "contract"
    )
    blocks = repartition_by_input_size(
        book_contracts.filter(~is_popular), "contract"
    ).join(packed_series, "contract")
    if not popular:
        return blocks
    popular_listings = book_contracts.filter(is_popular)
    popular_rows = contract_rows.filter(is_popular)
    if not whole_books:
        return blocks.unionByName(
            fan_out(popular_listings, popular_rows, "contract", pack)
        )
    # Sort so that copies of a block with the same target partition are adjacent and compress to about one copy's size.
    popular_blocks = fan_out(
        popular_listings, popular_rows, "contract", pack, bound_for="book_id"
    )
    return blocks.unionByName(
        popular_blocks.sortWithinPartitions("contract", "_period")
    )


def _value_columns(rows: DataFrame, *keys: str) -> list[str]:
    return [column for column in rows.columns if column not in (*keys, "trade_date")]


def _to_blocks(rows: DataFrame, *keys: str) -> DataFrame:
    """Pack daily rows into 64-day blocks. Columns are collected separately so that Spark can prune unused ones."""
    arrays = [
        expr(
            f"sort_array(collect_list(struct(trade_date, {column}))).{column} AS {column}"
        )
        for column in _value_columns(rows, *keys)
    ]
    return rows.groupBy(*keys, expr(f"{PERIOD} AS _period")).agg(
        expr(f"{DAY_MASK} AS _days"), *arrays
    )


def _to_linked_blocks(rows: DataFrame, *keys: str) -> DataFrame:
    next_period = f"lead(_period) OVER (PARTITION BY {', '.join(keys)} ORDER BY _period) AS _next_period"
    return _to_blocks(rows, *keys).selectExpr("*", next_period)


def _index_periods(index_rows: DataFrame) -> DataFrame:
    period_bounds = expr(f"min({PERIOD}) AS _first_period"), expr(
        f"max({PERIOD}) AS _last_period"
    )
    return index_rows.groupBy("index_code").agg(*period_bounds)


def _attach_index_blocks(blocks: DataFrame, index_columns: list[str]) -> DataFrame:
    """Copy each book's index block (the row with a null contract) onto its contract blocks for the same period."""
    index_value_template = "first(IF(contract IS NULL, {}, NULL), true) OVER (PARTITION BY book_id, index_code, _period)"
    source_columns = {
        "_index_days": "_days",
        **{column: column for column in index_columns},
    }
    with_index = blocks.withColumns(
        {
            column: expr(index_value_template.format(source))
            for column, source in source_columns.items()
        }
    )
    return with_index.filter("contract IS NOT NULL")


def _has_day_sql(mask: str) -> str:
    return f"bit_get({mask}, _day) <=> 1"


def _value_on_day_sql(column: str, mask: str) -> str:
    return f"IF({_has_day_sql(mask)}, get({column}, bit_count(shiftleft({mask}, 63 - _day)) - 1), NULL) AS {column}"
