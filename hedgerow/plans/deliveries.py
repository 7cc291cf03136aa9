"""Persist daily closing quotes across deliveries so that incremental jobs never rescan the archive."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from hedgerow.operators.combine import union_by_name
from hedgerow.operators.quotes import get_daily_closes, deduplicate_closes
from hedgerow.operators.restatement import filter_from_start_date
from hedgerow.sources.stored import StoredTable

_MAX_PUSHDOWN_CONTRACTS = 1000


@dataclass(frozen=True)
class Delivery:
    """The `get_daily_closes` output for one delivery (``arrived``) and all previous ones (``earlier``), if any."""

    keys: Sequence[str]
    arrived: DataFrame
    earlier: DataFrame | None

    def closes(self, history_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Union the new closes with the previous ones selected by ``history_filter``, and deduplicate them."""
        if self.earlier is None:
            return self.arrived
        return deduplicate_closes(
            union_by_name(self.arrived, history_filter(self.earlier)), self.keys
        )

    def on_its_days(self, closes: DataFrame) -> DataFrame:
        """Filter ``closes`` to the trade dates in this delivery.

        The number of collected dates is bounded by the calendar. Inlining them as literals enables predicate
        pushdown, so the scan skips other dates.
        """
        trade_dates = self.arrived.agg(collect_set("trade_date")).first()[0]
        date_literals = ", ".join(f"DATE '{trade_date}'" for trade_date in trade_dates)
        return closes.filter(f"trade_date IN ({date_literals or 'NULL'})")


class IncrementalReader:
    """Read the rows for a set of contracts, each starting at its own ``from_date``, without a full table scan.

    A join alone would not be pushed down to the scan, so a filter is applied first. It lists the contracts with the
    earliest start dates explicitly and covers the rest with a single lower bound on the trade date.
    """

    def __init__(self, start_dates: DataFrame):
        self._first_days = start_dates
        self._furthest = (
            start_dates.select("contract", "from_date")
            .orderBy("from_date")
            .take(_MAX_PUSHDOWN_CONTRACTS)
        )

    def read(self, table: StoredTable, key: str = "contract") -> DataFrame:
        return self.of(
            table.read(since=self._furthest[0].from_date if self._furthest else None),
            key,
        )

    def of(self, df: DataFrame, key: str = "contract") -> DataFrame:
        predicate = col(key).isin([row.contract for row in self._furthest])
        if len(self._furthest) == _MAX_PUSHDOWN_CONTRACTS:
            predicate |= expr(f"trade_date >= DATE '{self._furthest[-1].from_date}'")
        return filter_from_start_date(df.filter(predicate), self._first_days, key=key)


def record_delivery(
    log_table: StoredTable,
    quotes: DataFrame,
    keys: Sequence[str],
    fields: Mapping[str, str],
) -> Delivery:
    """Append the `get_daily_closes` output for ``quotes`` to ``log_table``.

    Readers keep the latest quote per day, so out-of-order and duplicate deliveries do not affect the result.
    """
    previous_closes = log_table.read() if log_table.exists() else None
    new_closes = log_table.append(
        get_daily_closes(quotes, keys, fields),
        condense=lambda df: deduplicate_closes(df, keys),
    )
    return Delivery(keys, new_closes, previous_closes)
