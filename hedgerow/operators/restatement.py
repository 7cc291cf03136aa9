"""Change detection for incrementally refreshing existing tables from a batch of new, late and corrected quotes.

**Restart points** avoid recomputing a contract's full history. There is one row per ``month_start`` in which the
contract is quoted, holding the month's last ``restart_date`` from which computation can resume, if any.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lead, lit

from hedgerow.functions.dates import month_start
from hedgerow.functions.series import daily_window, expanding_window
from hedgerow.operators.panels import FUTURES_FIELDS
from hedgerow.settings import SpanPair

PANEL_KEY = ["contract", "trade_date"]
GRID_KEY = ["contract", "short_window", "trade_date"]
RESTART_KEY = ["contract", "month_start"]


def get_panel_restart_points(ticker_closes: DataFrame) -> DataFrame:
    """Return the panel's restart points: per contract and month, the last day on which a ticker has all fields."""
    is_complete = " AND ".join(f"{field} IS NOT NULL" for field in FUTURES_FIELDS)
    by_contract_month = ticker_closes.groupBy(
        expr("ticker_root AS contract"), month_start()
    )
    return by_contract_month.agg(
        expr(f"max(IF({is_complete}, trade_date, NULL)) AS restart_date")
    )


def get_grid_restart_points(
    closes: DataFrame, grid_signals: DataFrame, pairs: Sequence[SpanPair]
) -> DataFrame:
    """Return each restart point's ``state``: moving-average state, cumulative grid row count and mean signal that day.

    If ``grid_signals`` was itself resumed, it includes the ``state`` added by `with_resume_state`.
    """
    if "state" not in grid_signals.columns:
        grid_signals = grid_signals.withColumn(
            "state", lit(None).cast("struct<n_rows: long, signal: double>")
        )
    signals = [
        f"IF(lag_signal_{short}_{long} IS NULL, NULL, signal_{short}_{long})"
        for short, long in pairs
    ]
    n_signals = " + ".join(f"int({signal} IS NOT NULL)" for signal in signals)
    mean_signal = f"try_divide({' + '.join(f'coalesce({signal}, 0D)' for signal in signals)}, {n_signals})"
    n_rows = expr(f"sum(coalesce(state.n_rows, {n_signals}))").over(
        expanding_window(daily_window("contract"))
    )
    windowed = grid_signals.withColumns(
        {"n_rows": n_rows, "next": lead("trade_date").over(daily_window("contract"))}
    )
    restart_points = windowed.filter(
        "next IS NULL OR next > last_day(trade_date)"
    ).select(
        "contract",
        month_start(),
        expr("trade_date AS restart_date"),
        expr(
            f"struct(memory, n_rows, coalesce(state.signal, {mean_signal}) AS signal) AS state"
        ),
    )
    contract_months = closes.select(
        expr("ticker_root AS contract"), month_start()
    ).distinct()
    return contract_months.join(restart_points, RESTART_KEY, "left")


def find_resume_points(restart_points: DataFrame, batch: DataFrame) -> DataFrame:
    """Find the ``from_date`` to recompute from for each contract in ``batch``, and the ``state`` on that date, if any.

    ``touched_date`` is the contract's earliest date in the batch. Earlier rows cannot change.
    """
    affected_contracts = batch.groupBy(expr("ticker_root AS contract")).agg(
        expr("min(trade_date) AS touched_date")
    )
    valid_restart_date = "IF(restart_date < touched_date, restart_date, NULL)"
    state_aggs = (
        [expr(f"max_by(state, {valid_restart_date}) AS state")]
        if "state" in restart_points.columns
        else []
    )
    from_date = expr(
        f"coalesce(max({valid_restart_date}), least(min(month_start), touched_date)) AS from_date"
    )
    return (
        affected_contracts.join(restart_points, "contract", "left")
        .groupBy("contract", "touched_date")
        .agg(from_date, *state_aggs)
    )


def filter_from_start_date(
    df: DataFrame,
    start_dates: DataFrame,
    date_column: str = "from_date",
    key: str = "contract",
) -> DataFrame:
    """Keep the rows of contracts in ``start_dates`` that fall on or after the date in its ``date_column``."""
    joined = df.join(
        start_dates.selectExpr(f"contract AS {key}", f"{date_column} AS _first_day"),
        key,
    )
    return joined.filter("trade_date >= _first_day").select(*df.columns)


def with_resume_state(df: DataFrame, resume_points: DataFrame) -> DataFrame:
    """Add the ``state`` from `find_resume_points` to the row at which each contract is resumed."""
    return df.join(
        resume_points.selectExpr("contract", "from_date AS trade_date", "state"),
        PANEL_KEY,
        "left",
    )


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changed keys with their ``change_kind``, new values (null for a delete) and ``old`` row."""
    value_struct = (
        f"struct({', '.join(column for column in new.columns if column not in keys)})"
    )
    return (
        old.selectExpr(*keys, f"{value_struct} AS old")
        .join(new.selectExpr(*keys, f"{value_struct} AS new"), list(keys), "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *keys,
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_kind",
            "old",
            "new.*",
        )
    )


def diff_panels(old_panel: DataFrame, new_panel: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between futures panel snapshots, with the old price and price change."""
    value_columns = [column for column in new_panel.columns if column not in PANEL_KEY]
    return diff_rows(old_panel, new_panel, PANEL_KEY).selectExpr(
        *PANEL_KEY,
        "change_kind",
        "old.px AS old_px",
        "old.px_diff AS old_px_diff",
        *value_columns,
    )


def filter_selection_changes(match_changes: DataFrame) -> DataFrame:
    """Filter the `diff_rows` output for matched contracts to rows where the current or previous selection changed."""
    return match_changes.filter(
        "NOT (contract <=> old.contract AND lag_contract <=> old.lag_contract)"
    ).selectExpr(
        "book_id",
        "trade_date",
        "change_kind",
        "old.contract AS old_contract",
        "old.lag_contract AS old_lag_contract",
        "contract",
        "lag_contract",
    )


def find_first_repriced_dates(level_changes: DataFrame) -> DataFrame:
    """Return each contract's first day with a new or changed price as ``from_date``. Trends ignore risk fields."""
    repriced = level_changes.filter("px IS DISTINCT FROM old.px")
    return repriced.groupBy("contract").agg(expr("min(trade_date) AS from_date"))


def build_refresh_report(
    old_points: DataFrame, new_points: DataFrame, first_repriced_dates: DataFrame
) -> DataFrame:
    """Report each contract's grid row counts before and after a refresh, first changed date and latest signal.

    Counts and signals come from the `get_grid_restart_points` output, which avoids scanning the grid itself.
    """
    old_stats = old_points.groupBy("contract").agg(
        expr("max(state.n_rows) AS rows_before")
    )
    new_stats = new_points.groupBy("contract").agg(
        expr("max(state.n_rows) AS rows_after"),
        expr("max(IF(state.signal IS NULL, NULL, restart_date)) AS last_date"),
        expr(
            "max_by(state.signal, IF(state.signal IS NULL, NULL, restart_date)) AS last_signal"
        ),
    )
    return (
        new_stats.join(old_stats, "contract", "left")
        .filter("rows_before > 0 OR rows_after > 0")
        .join(first_repriced_dates, "contract", "left")
        .selectExpr(
            "contract",
            "coalesce(rows_before, 0) AS rows_before",
            "rows_after",
            "from_date AS first_changed_date",
            "last_date",
            "last_signal",
        )
    )
