"""Streaming jobs. Each is called as ``job(spark, data_dir, **options)`` and passes ``options`` to `LiveTable`.

A job returns its table once all available files are processed. Late quotes are never dropped. The ``sql``
directory defines the expected contents of each table in plain SQL.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hedgerow.operators import universe
from hedgerow.operators.combine import union_by_name
from hedgerow.operators.panels import INDEX_FIELDS, PRICE_FIELDS, RISK_FIELDS
from hedgerow.operators.quotes import IS_VALID, normalise_quotes
from hedgerow.settings import DEFAULTS, Settings
from hedgerow.sources.inputs import FEEDS, read_input, stream_input
from hedgerow.sources.stored import Layout
from hedgerow.streaming import revisions
from hedgerow.streaming.live_table import LiveTable

_IS_LATE = "received_at > quote_ts + INTERVAL 48 HOURS"


def stream_risk_upsert(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert each future's daily duration and convexity from the risk feed into ``daily_risk``."""
    table = LiveTable(spark, "daily_risk", ["contract", "trade_date"], **options)
    return table.follow_quotes(
        _quotes(spark, data_dir, "futures_risk"), RISK_FIELDS, revisions.daily_risk
    )


def stream_trend_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, **options
) -> DataFrame:
    """Upsert each future's next position under the crossover rule into ``positions_<short>_<long>``."""
    short, long = settings.crossover_pair
    contract_layout = Layout(["ticker_root"])
    table = LiveTable(
        spark,
        f"positions_{short}_{long}",
        ["contract"],
        closes_layout=contract_layout,
        **options,
    )
    compute_updates = partial(
        revisions.trend_positions, read_positions=table.read, pair=(short, long)
    )
    positions = table.follow_quotes(
        _quotes(spark, data_dir, "futures_prices"), PRICE_FIELDS, compute_updates
    )
    return positions.drop("last_close", "day_before")


def stream_hedge_match(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert each book's daily best-matched contract and weights into ``hedge_matches`` from the risk and index feeds.

    The books and their ticker lists are treated as static; after changing them, restart with a new ``out_dir``.
    """
    books, ticker_lists = (
        read_input(spark, data_dir, name) for name in ("books", "hedge_universe")
    )
    book_contracts = universe.book_contracts(books, ticker_lists)
    quotes = union_by_name(
        _quotes(spark, data_dir, "futures_risk"),
        _quotes(spark, data_dir, "index_quotes"),
    )
    duration_fields = {
        "ctd_dur": RISK_FIELDS["ctd_dur"],
        "mod_dur": INDEX_FIELDS["mod_dur"],
    }
    table = LiveTable(spark, "hedge_matches", ["book_id", "trade_date"], **options)
    return table.follow_quotes(
        quotes,
        duration_fields,
        partial(revisions.hedge_matches, book_contracts=book_contracts),
    )


def stream_feed_health(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain total, invalid and late quote counts per feed and arrival date in ``feed_health``.

    The state is only one row per feed and day, so no watermark is needed.
    """
    counts = (
        union_by_name(*(_quotes(spark, data_dir, feed) for feed in FEEDS))
        .selectExpr("*", "date(received_at) AS arrival_date", f"{IS_VALID} AS usable")
        .groupBy("feed", "arrival_date")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(NOT usable) AS n_rejected"),
            expr(f"count_if(usable AND {_IS_LATE}) AS n_late"),
            expr(
                "max(IF(usable, datediff(arrival_date, trade_date), NULL)) AS max_delay_days"
            ),
        )
    )
    return LiveTable(
        spark, "feed_health", ["feed", "arrival_date"], **options
    ).follow_aggregate(counts)


def _quotes(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return normalise_quotes(stream_input(spark, data_dir, feed), feed)
