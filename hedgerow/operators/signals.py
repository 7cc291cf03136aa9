"""Trend signals. Each is computed once per contract or rate, regardless of how many books use it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from hedgerow.functions.series import daily_window, change
from hedgerow.functions.statistics import sharpe_ratio
from hedgerow.operators.blocks import expand_to_book_days
from hedgerow.operators.combine import repartition_by_input_size
from hedgerow.operators.exponential import with_exponential_means, with_normalised_mean
from hedgerow.settings import DEFAULTS, SpanPair

# Labels of the two mortgage-rate features.
RATE_CHANGE = "mtge_diff"
RATE_TREND = "mtge_signal"

_PNL_EXPRS = [
    "signum(lag_signal) * px_bps AS signal_bps",
    "signum(lag_signal) * px_rtn AS signal_rtn",
]


def crossover_signal(
    futures_panel: DataFrame, pair: SpanPair = DEFAULTS.crossover_pair
) -> DataFrame:
    """Compute the price-normalised moving-average crossover signal and the P&L from trading its lagged sign."""
    short, long = pair
    return _unpivot_signals(_with_crossovers(futures_panel, [pair]), [pair]).selectExpr(
        "contract",
        "trade_date",
        "px",
        f"mean_{short} AS short_mean",
        f"mean_{long} AS long_mean",
        "signal",
        "lag_signal",
        *_PNL_EXPRS,
    )


def backtest_crossover_pairs(
    futures_panel: DataFrame, pairs: Sequence[SpanPair]
) -> DataFrame:
    """Compute the crossover rule's Sharpe ratio, total P&L and position change count per contract and span pair."""
    signal_cols = [f"signal_{short}_{long}" for short, long in pairs]
    contract_window = daily_window("contract")
    # A signal is undefined only when the price is zero, so all pairs trade on the same days.
    traded = _with_crossovers(futures_panel, pairs).dropna(
        subset=[signal_cols[0], f"lag_{signal_cols[0]}"]
    )
    lagged = traded.withColumns(
        {
            f"earlier_{name}": lag(f"lag_{name}").over(contract_window)
            for name in signal_cols
        }
    )
    return (
        _unpivot_signals(lagged, pairs, "earlier_signal")
        .selectExpr("*", *_PNL_EXPRS)
        .groupBy("contract", "short_window", "long_window")
        .agg(
            expr("count(*) AS n_days"),
            sharpe_ratio("signal_rtn").alias("sharpe"),
            expr("sum(signal_bps) AS total_bps"),
            expr("count_if(signum(lag_signal) <> signum(earlier_signal)) AS n_flips"),
        )
    )


def trend_grid(
    futures_levels: DataFrame, pairs: Sequence[SpanPair] = DEFAULTS.grid_pairs
) -> DataFrame:
    """Compute each span pair's moving-average difference divided by the long-span deviation, and its one-row lag.

    The signal is undefined until the contract's price first changes, so those rows are dropped.
    """
    return unpivot_grid_signals(with_grid_signals(futures_levels, pairs), pairs)


def with_grid_signals(
    futures_levels: DataFrame, pairs: Sequence[SpanPair], seed: str | None = None
) -> DataFrame:
    """Add ``signal_<short>_<long>`` and its lag for each pair. ``seed`` is passed to `with_exponential_means`."""
    short_spans, long_spans = zip(*pairs)
    means = with_exponential_means(
        repartition_by_input_size(futures_levels, "contract"),
        ["contract"],
        "px",
        short_spans,
        long_spans,
        seed,
    )
    return _with_signals(means, pairs, scale="deviation_{long}")


def unpivot_grid_signals(
    grid_signals: DataFrame, pairs: Sequence[SpanPair]
) -> DataFrame:
    """Unpivot the output of `with_grid_signals` into the `trend_grid` schema."""
    columns = [
        "contract",
        "short_window",
        "trade_date",
        "long_window",
        "px",
        "signal",
        "lag_signal",
    ]
    return _unpivot_signals(grid_signals, pairs).select(columns)


def ensemble_trend(trend_grid: DataFrame) -> DataFrame:
    """Average the grid's lagged signals into one ``trend`` per contract and day, known at the previous close."""
    return trend_grid.groupBy("contract", "trade_date").agg(
        expr("avg(lag_signal) AS trend")
    )


def attach_ensemble_trend(
    futures_levels: DataFrame, ensemble_trend: DataFrame
) -> DataFrame:
    """Add ``trend`` from ``ensemble_trend``, null where unmatched, using `repartition_by_input_size` on contract.

    A union and window replace a join, which would shuffle both tables by contract and day and then need a second
    shuffle by contract.
    """
    levels = futures_levels.selectExpr("*", "true AS _is_level")
    return (
        repartition_by_input_size(
            levels.unionByName(ensemble_trend, allowMissingColumns=True), "contract"
        )
        .withColumn(
            "trend", F.max("trend").over(daily_window("contract").rangeBetween(0, 0))
        )
        .filter("_is_level")
        .drop("_is_level")
    )


def with_trend(
    futures_levels: DataFrame, pairs: Sequence[SpanPair] = DEFAULTS.grid_pairs
) -> DataFrame:
    """Add the same ``trend`` as `ensemble_trend`, null where undefined, without unpivoting the grid first."""
    sum_sql = " + ".join(f"lag_signal_{short}_{long}" for short, long in pairs)
    signals = with_grid_signals(futures_levels, pairs)
    return signals.selectExpr(
        *futures_levels.columns, f"({sum_sql}) / {len(pairs)} AS trend"
    )


def rate_features(
    misc_series: DataFrame, books: DataFrame, window_size: int = DEFAULTS.rate_window
) -> DataFrame:
    """Compute two features for every mortgage rate referenced by a book, in long format.

    They are the change over ``window_size`` rows and the exponential mean of one-row changes as of the previous day.
    """
    rate_window = daily_window("rate_code")
    rate_changes = (
        misc_series.withColumnRenamed("series", "rate_code")
        .join(books.select("rate_code").distinct(), "rate_code", "left_semi")
        .withColumns(
            {
                "move": change("quote_value", rate_window),
                RATE_CHANGE: change("quote_value", rate_window, window_size),
            }
        )
        .filter("move IS NOT NULL")
    )
    return (
        with_normalised_mean(rate_changes, ["rate_code"], "move", window_size)
        .withColumn(RATE_TREND, lag(f"mean_{window_size}").over(rate_window))
        .unpivot(
            ["rate_code", "trade_date"],
            [RATE_CHANGE, RATE_TREND],
            "feature",
            "feature_value",
        )
        .filter("feature_value IS NOT NULL")
        .select("rate_code", "feature", "trade_date", "feature_value")
    )


def short_breadth(
    book_contracts: DataFrame, ensemble_trend: DataFrame, whole_books: bool = False
) -> DataFrame:
    """Count the contracts with a trend, and those with a negative trend, per book and day."""
    return (
        expand_to_book_days(book_contracts, ensemble_trend, whole_books=whole_books)
        .groupBy("book_id", "trade_date")
        .agg(expr("count(*) AS n_contracts"), expr("count_if(trend < 0) AS n_short"))
    )


def short_duration(
    book_contracts: DataFrame,
    contract_days: DataFrame,
    index_levels: DataFrame,
    whole_books: bool = False,
) -> DataFrame:
    """Return the mean duration of a book's downtrending contracts and its index duration, on days with at least one."""
    downtrending = contract_days.filter("trend < 0 AND ctd_dur IS NOT NULL").select(
        "contract", "trade_date", "ctd_dur"
    )
    index_durations = index_levels.select("index_code", "trade_date", "mod_dur")
    return (
        expand_to_book_days(
            book_contracts, downtrending, index_durations, whole_books=whole_books
        )
        .filter("indexed")
        .groupBy("book_id", "index_code", "trade_date")
        .agg(
            expr("count(*) AS n_short"),
            expr("avg(ctd_dur) AS mean_ctd_dur"),
            expr("max(mod_dur) AS mod_dur"),
        )
        .select("book_id", "trade_date", "n_short", "mean_ctd_dur", "mod_dur")
    )


def _with_crossovers(futures_panel: DataFrame, pairs: Sequence[SpanPair]) -> DataFrame:
    means = with_exponential_means(
        futures_panel, ["contract"], "px", [span for pair in pairs for span in pair]
    )
    return _with_signals(means, pairs, scale="px")


def _with_signals(means: DataFrame, pairs: Sequence[SpanPair], scale: str) -> DataFrame:
    """Add each pair's signal and its lag in wide format, so that the window functions process each day only once.

    ``scale`` is the divisor column's name and may contain a ``{long}`` placeholder for the pair's long span.
    """
    signal_exprs = {
        f"signal_{short}_{long}": expr(
            f"try_divide(excess_{long} - excess_{short}, {scale.format(long=long)})"
        )
        for short, long in pairs
    }
    contract_window = daily_window("contract")
    return means.withColumns(signal_exprs).withColumns(
        {f"lag_{name}": lag(name).over(contract_window) for name in signal_exprs}
    )


def _unpivot_signals(
    signals: DataFrame, pairs: Sequence[SpanPair], *extra_columns: str
) -> DataFrame:
    """Unpivot to one row per input row and span pair, dropping rows with a null signal or lagged signal."""
    pair_structs = []
    for short, long in pairs:
        fields_sql = ", ".join(
            f"{name}_{short}_{long} AS {name}"
            for name in ("signal", "lag_signal", *extra_columns)
        )
        pair_structs.append(
            f"struct({short} AS short_window, {long} AS long_window, {fields_sql})"
        )
    unpivoted = signals.selectExpr("*", f"inline(array({', '.join(pair_structs)}))")
    return unpivoted.filter("signal IS NOT NULL AND lag_signal IS NOT NULL")
