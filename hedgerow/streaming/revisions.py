"""Compute the rows to upsert into each live table for a delivery of quotes.

Results depend only on the set of quotes received, not on arrival order or batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, lead, row_number

from hedgerow.functions.tickers import index_code
from hedgerow.operators.combine import fan_out, fan_out_to_books, union_by_name
from hedgerow.operators.exponential import smoothing_factor
from hedgerow.operators.hedges import SQUARED_GAP, with_neutral_weights
from hedgerow.operators.ranking import BOOK_DAY_KEY, select_lowest
from hedgerow.plans.deliveries import Delivery, IncrementalReader
from hedgerow.settings import SpanPair


def daily_risk(delivery: Delivery) -> DataFrame:
    """Return duration and convexity, with their quote IDs, for each contract and date in the delivery."""

    def filter_to_affected_keys(history: DataFrame) -> DataFrame:
        return delivery.on_its_days(history).join(
            delivery.arrived, ["ticker_root", "trade_date"], "left_semi"
        )

    return delivery.closes(filter_to_affected_keys).selectExpr(
        "ticker_root AS contract",
        "trade_date",
        "ctd_dur.quote_value AS ctd_dur",
        "ctd_dur.quote_id AS dur_quote_id",
        "ctd_cnvx.quote_value AS ctd_cnvx",
        "ctd_cnvx.quote_id AS cnvx_quote_id",
    )


def trend_positions(
    delivery: Delivery, read_positions: Callable[[], DataFrame | None], pair: SpanPair
) -> DataFrame:
    """Return the latest crossover signal and position for each contract in the delivery.

    Each row also stores its ``last_close`` and the previous day's moving averages in ``day_before``, so new dates and
    updates to the latest date need no history. A contract with an older correction is recomputed from the log of
    closes. All contracts are recomputed if an interrupted run logged closes before any positions were written.
    """
    positions = read_positions()
    if positions is None:
        return _compute_latest_crossover(
            _to_position_rows(delivery.closes(lambda history: history)), pair
        )
    min_dates = delivery.arrived.groupBy(expr("ticker_root AS contract")).agg(
        expr("min(trade_date) AS touched")
    )
    affected_positions = positions.join(min_dates, "contract")
    replay_reader = IncrementalReader(
        affected_positions.filter("touched < last_date").selectExpr(
            "contract", "DATE '0001-01-01' AS from_date"
        )
    )
    resumable_positions = affected_positions.filter("touched >= last_date")
    last_closes = resumable_positions.selectExpr(
        "last_date AS trade_date", "contract AS ticker_root", "last_close AS px"
    )
    position_rows = _to_position_rows(
        delivery.closes(
            lambda history: union_by_name(
                replay_reader.of(history, "ticker_root"), last_closes
            )
        )
    )
    previous_state = resumable_positions.filter("day_before.n_days > 0").select(
        "contract", "day_before.*"
    )
    return _compute_latest_crossover(
        position_rows.unionByName(previous_state, allowMissingColumns=True), pair
    )


def hedge_matches(delivery: Delivery, book_contracts: DataFrame) -> DataFrame:
    """Return the best duration match and its weights for each book and date with a new quote for either leg."""
    closes = delivery.closes(delivery.on_its_days)
    if delivery.earlier is None:
        candidates = fan_out_to_books(book_contracts, _get_contract_durations(closes))
    else:
        affected_contracts = fan_out(
            book_contracts,
            _find_revised_book_days(delivery.arrived, book_contracts),
            "book_id",
        )
        candidates = affected_contracts.join(
            _get_contract_durations(closes), ["contract", "trade_date"]
        )
    legs = candidates.join(_get_index_durations(closes), ["index_code", "trade_date"])
    matches = select_lowest(legs.selectExpr("*", f"{SQUARED_GAP} AS gap"), "gap")
    return with_neutral_weights(
        matches.select(*BOOK_DAY_KEY, "contract", "ctd_dur", "mod_dur")
    )


def _to_position_rows(closes: DataFrame) -> DataFrame:
    """Convert daily closes to the stored position format, treating each as a one-day history."""
    return closes.selectExpr(
        "ticker_root AS contract",
        "1L AS n_days",
        "trade_date AS last_date",
        *(
            f"px.quote_value AS {column}"
            for column in ("px", "short_mean", "long_mean")
        ),
        "px AS last_close",
    )


def _compute_latest_crossover(position_rows: DataFrame, pair: SpanPair) -> DataFrame:
    """Compute the latest exponential moving average (EMA) crossover for each contract.

    Only the final EMA is needed, and it equals the last price minus the sum of past price changes decayed by age.
    That sum is a plain aggregation, and is exactly 0 if the price never changed.
    """
    newest_first = Window.partitionBy("contract").orderBy(desc("last_date"))

    def build_state_aggs(age: int) -> list[Column]:
        """Build aggregates for the state as of ``age`` rows before the latest row."""
        sum_terms = {"n_days": "n_days", "px": f"IF(age = {age}, px, NULL)"}
        for span_name, span in zip(("short", "long"), pair):
            decay = f"{1 - smoothing_factor(span)}D"
            change_expr = f"px - {span_name}_mean + {decay} * coalesce(px - lag_px, 0D)"
            sum_terms[f"{span_name}_excess"] = (
                f"({change_expr}) * pow({decay}, age - {age})"
            )
        sums = (
            expr(f"sum(IF(age < {age}, NULL, {sql})) AS {name}_{age}")
            for name, sql in sum_terms.items()
        )
        return [
            *sums,
            expr(f"max(IF(age = {age}, last_date, NULL)) AS last_date_{age}"),
        ]

    def build_state_exprs(age: int) -> list[str]:
        means = (
            f"px_{age} - {span_name}_excess_{age} AS {span_name}_mean"
            for span_name in ("short", "long")
        )
        return [
            *(f"{name}_{age} AS {name}" for name in ("n_days", "last_date", "px")),
            *means,
        ]

    last_quote = (
        expr(f"max(IF(age = 0, last_close.{name}, NULL)) AS {name}")
        for name in ("quote_ts", "quote_id")
    )
    return (
        position_rows.withColumns(
            {
                "lag_px": lead("px").over(newest_first),
                "age": row_number().over(newest_first) - 1,
            }
        )
        .groupBy("contract")
        .agg(*build_state_aggs(0), *build_state_aggs(1), *last_quote)
        .selectExpr(
            "contract",
            *build_state_exprs(0),
            "try_divide(long_excess_0 - short_excess_0, px_0) AS signal",
            "int(signum(signal)) AS next_position",
            "struct(quote_ts, quote_id, px_0 AS quote_value) AS last_close",
            f"struct({', '.join(build_state_exprs(1))}) AS day_before",
        )
    )


def _find_revised_book_days(
    new_closes: DataFrame, book_contracts: DataFrame
) -> DataFrame:
    book_indices = book_contracts.select("book_id", "index_code").distinct()
    return union_by_name(
        fan_out_to_books(book_contracts, _get_contract_durations(new_closes)).select(
            *BOOK_DAY_KEY
        ),
        fan_out(book_indices, _get_index_durations(new_closes), "index_code").select(
            *BOOK_DAY_KEY
        ),
    ).distinct()


def _get_contract_durations(closes: DataFrame) -> DataFrame:
    durations = closes.filter("ctd_dur IS NOT NULL")
    return durations.selectExpr(
        "ticker_root AS contract", "trade_date", "ctd_dur.quote_value AS ctd_dur"
    )


def _get_index_durations(closes: DataFrame) -> DataFrame:
    durations = closes.filter("mod_dur IS NOT NULL").withColumn(
        "index_code", index_code()
    )
    return durations.selectExpr(
        "index_code", "trade_date", "mod_dur.quote_value AS mod_dur"
    )
