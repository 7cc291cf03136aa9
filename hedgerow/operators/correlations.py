"""Covariances and correlations of a book's signals and strategies, using pairwise-complete observations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hedgerow.functions.series import daily_window, change
from hedgerow.functions.tickers import contract_label_sql
from hedgerow.operators.combine import fan_out_to_books, union_by_name
from hedgerow.operators.packed import pack_series
from hedgerow.operators.replication import LEVEL_COLUMNS, UNPIVOT_LEVELS_EXPR
from hedgerow.operators.signals import RATE_TREND

# A strategy's label starts with the prefix of its family.
BASIS_PREFIX = "MBS Basis: "
TREND_PREFIX = "Trend: "

_PEARSON = (
    "IF(squares_a > 0 AND squares_b > 0, "
    "greatest(-1D, least(1D, products / (sqrt(squares_a) * sqrt(squares_b)))), NULL)"
)


def signal_series(trend_grid: DataFrame) -> DataFrame:
    """Pack the lagged signal of each contract and span pair into a series, labelled like 'ABCD05 8&32'."""
    packed = pack_series(
        trend_grid, ["contract", "short_window", "long_window"], "lag_signal"
    )
    return packed.withColumn(
        "series", expr("concat(contract, ' ', short_window, '&', long_window)")
    )


def covariance_matrix(moments: DataFrame) -> DataFrame:
    """Compute sample covariances from `pairwise_moments`; null if fewer than two days overlap."""
    covariance = "IF(n_days > 1, products / (n_days - 1), NULL) AS covariance"
    return moments.selectExpr("book_id", "series_a", "series_b", "n_days", covariance)


def correlation_matrix(moments: DataFrame) -> DataFrame:
    """Compute Pearson correlations from `pairwise_moments`; null unless both series vary on the overlapping days."""
    return moments.selectExpr(
        "book_id", "series_a", "series_b", "n_days", f"{_PEARSON} AS corr"
    )


def strategy_panel(
    book_contracts: DataFrame,
    basis_spreads: DataFrame,
    crossover_signal: DataFrame,
    trend_replication: DataFrame,
    difference_replicas: bool = False,
) -> DataFrame:
    """Combine each book's basis and trend strategies into one labelled daily table.

    The benchmark is included as its daily change, which is null on its first day. The two replicas are included as
    cumulative levels, or as daily changes if ``difference_replicas`` is set.
    """
    basis_rows, trend_rows, replica_rows = _build_strategy_rows(
        basis_spreads, crossover_signal, trend_replication, difference_replicas
    )
    return union_by_name(
        basis_rows,
        fan_out_to_books(book_contracts, trend_rows).select(*basis_rows.columns),
        replica_rows,
    )


def strategy_series(
    book_contracts: DataFrame,
    basis_spreads: DataFrame,
    crossover_signal: DataFrame,
    trend_replication: DataFrame,
    difference_replicas: bool = False,
) -> DataFrame:
    """Return `strategy_panel` as packed series. Each contract's trend is packed once, before the fan-out to books."""
    basis_rows, trend_rows, replica_rows = _build_strategy_rows(
        basis_spreads, crossover_signal, trend_replication, difference_replicas
    )
    book_series = [
        pack_series(df, ["book_id", "strategy"], "signal_bps")
        for df in (basis_rows, replica_rows)
    ]
    contract_series = fan_out_to_books(
        book_contracts, pack_series(trend_rows, ["contract", "strategy"], "signal_bps")
    )
    return union_by_name(
        *book_series, contract_series.select(*book_series[0].columns)
    ).withColumnRenamed("strategy", "series")


def strategy_correlation(strategy_moments: DataFrame) -> DataFrame:
    """Compute the full correlation matrix of each book's strategies, plus values rounded to one decimal for display."""
    return strategy_moments.selectExpr(
        "book_id",
        "series_a AS strategy_a",
        "series_b AS strategy_b",
        "n_days",
        f"{_PEARSON} AS corr",
        f"bround({_PEARSON}, 1) AS corr_rounded",
    )


def cross_family_correlation(strategy_correlation: DataFrame) -> DataFrame:
    """Filter the strategy correlation matrix to pairs of a basis strategy and a trend strategy."""
    return strategy_correlation.filter(
        f"startswith(strategy_a, '{BASIS_PREFIX}') AND startswith(strategy_b, '{TREND_PREFIX}')"
    ).selectExpr(
        "book_id",
        "strategy_a AS basis_strategy",
        "strategy_b AS trend_strategy",
        "n_days",
        "corr",
    )


def rate_and_signal_series(
    book_contracts: DataFrame,
    books: DataFrame,
    crossover_signal: DataFrame,
    rate_features: DataFrame,
) -> DataFrame:
    """Pack each book's mortgage-rate trend and its contracts' lagged signals into series, on days when both exist."""
    listings = book_contracts.join(books.select("book_id", "rate_code"), "book_id")
    signals_with_rates = fan_out_to_books(listings, crossover_signal).join(
        rate_features.filter(f"feature = '{RATE_TREND}'"), ["rate_code", "trade_date"]
    )
    signals = signals_with_rates.selectExpr(
        "book_id",
        f"{contract_label_sql(RATE_TREND)} AS series",
        "trade_date",
        "lag_signal",
    )
    rates = signals_with_rates.selectExpr(
        "book_id", "feature AS series", "trade_date", "feature_value AS lag_signal"
    ).distinct()
    return pack_series(
        union_by_name(signals, rates), ["book_id", "series"], "lag_signal"
    )


def _build_strategy_rows(
    basis_spreads: DataFrame,
    crossover_signal: DataFrame,
    trend_replication: DataFrame,
    difference_replicas: bool,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build labelled daily rows for basis strategies (per book), trends (per contract) and replicas (per book)."""
    diff_columns = (
        LEVEL_COLUMNS.values() if difference_replicas else [LEVEL_COLUMNS["Benchmark"]]
    )
    changes = {
        column: change(column, daily_window("book_id")) for column in diff_columns
    }
    replica_rows = trend_replication.withColumns(changes).selectExpr(
        "*", f"{UNPIVOT_LEVELS_EXPR} AS (name, level)"
    )

    def to_strategy_schema(
        df: DataFrame, key_column: str, family: str, label_sql: str, value_column: str
    ) -> DataFrame:
        return df.selectExpr(
            key_column,
            f"{label_sql} AS strategy",
            "trade_date",
            f"'{family}' AS family",
            f"{value_column} AS signal_bps",
        )

    return (
        to_strategy_schema(
            basis_spreads, "book_id", "basis", f"'{BASIS_PREFIX}' || strategy", "spread"
        ),
        to_strategy_schema(
            crossover_signal,
            "contract",
            "trend",
            f"'{TREND_PREFIX}' || {contract_label_sql(*LEVEL_COLUMNS)}",
            "signal_bps",
        ),
        to_strategy_schema(
            replica_rows, "book_id", "trend", f"'{TREND_PREFIX}' || name", "level"
        ),
    )
