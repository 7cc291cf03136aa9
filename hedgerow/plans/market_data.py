"""Jobs that validate the raw feeds and transform them into daily tables."""

from pyspark.sql import DataFrame, SparkSession

from hedgerow.operators import anomalies, inventory, quotes, universe
from hedgerow.plans.tables import Tables
from hedgerow.sources.folders import new_run_folder
from hedgerow.sources.inputs import read_input
from hedgerow.sources.ticker_files import (
    compute_group_count,
    read_ticker_files,
    write_ticker_files,
)


def collect_market_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Persist the auxiliary series, index series and futures panel for downstream jobs, and return their inventory."""
    tables = Tables(spark, data_dir, out_dir, **options).store(
        "misc_series", "index_series", "futures_panel"
    )
    return inventory.market_data_inventory(
        tables.misc_series, tables.index_series, tables.futures_panel
    )


def collect_level_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Persist the levels of the listed contracts and all indices for the studies, and return their inventory."""
    tables = Tables(spark, data_dir, out_dir, **options).store(
        "futures_levels", "index_levels"
    )
    return inventory.level_data_inventory(tables.futures_levels, tables.index_levels)


def clean_quotes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Persist one value per series and day, resolving duplicate, corrected and intraday quotes across all feeds."""
    return Tables(spark, data_dir, **options).store("clean_quotes").clean_quotes


def quote_rejects(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write invalid raw rows to the ``quarantine`` table, and report each rejected quote with its reason."""
    return quotes.count_rejected_quotes(
        Tables(spark, data_dir, **options).store("quarantine").quarantine
    )


def repeated_key_audit(
    spark: SparkSession, data_dir: str, strict: bool = False, **options
) -> DataFrame:
    """Return duplicate daily keys, where the daily value depends on which quote is selected.

    If ``strict`` is set, any such key fails the job instead.
    """
    tables = Tables(spark, data_dir, **options)
    if strict:
        quotes.clean_quotes_strict(tables.all_quotes).count()
    return quotes.find_duplicate_keys(tables.all_quotes)


def feed_coverage_estimate(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate series and series-day counts per feed and month to detect gaps in the archive."""
    return quotes.compute_monthly_coverage(
        Tables(spark, data_dir, **options).all_quotes
    )


def price_anomalies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect zeros, spikes and stale values in futures prices, since one can dominate a trend or a Sharpe ratio."""
    return anomalies.detect_price_anomalies(
        Tables(spark, data_dir, **options).price_quotes
    )


def book_contracts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build each book's hedge candidates from the manually maintained ticker lists."""
    return Tables(spark, data_dir, **options).book_contracts


def ticker_file_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Archive prices by ticker root, read back the listed contracts, and return a per-contract load report."""
    tables = Tables(spark, data_dir, out_dir, **options)
    archive_dir = f"{new_run_folder(spark, out_dir)}/prices_by_root"
    n_bytes = sum(
        file_size for file_size, _ in tables.input_files["futures_prices"].values()
    )
    write_ticker_files(
        read_input(spark, data_dir, "futures_prices"),
        archive_dir,
        compute_group_count(n_bytes),
    )
    contracts = tables.store("book_contracts").book_contracts
    return universe.build_load_report(
        contracts,
        read_ticker_files(spark, archive_dir, contracts.select("contract").distinct()),
    )


def futures_panel(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Persist daily price, duration, convexity and returns for every future, dropping incomplete days."""
    return Tables(spark, data_dir, **options).store("futures_panel").futures_panel


def index_series(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Persist daily level, duration, spread and returns for every mortgage index."""
    return Tables(spark, data_dir, **options).store("index_series").index_series


def misc_series(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Persist the trend benchmarks, volatility indices and mortgage rates as one daily table."""
    return Tables(spark, data_dir, **options).store("misc_series").misc_series


def futures_levels(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Persist daily price and risk for the listed contracts, keeping days with one missing risk field."""
    return Tables(spark, data_dir, **options).store("futures_levels").futures_levels


def index_levels(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Persist daily level, duration and spread for every mortgage index, dropping incomplete days."""
    return Tables(spark, data_dir, **options).store("index_levels").index_levels


def contract_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report the duration history available for each listed contract, since start dates differ."""
    return universe.compute_contract_coverage(
        Tables(spark, data_dir, **options).futures_levels
    )


def panel_returns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Align each book's contracts to a common calendar, forward-fill prices and compute returns across gaps."""
    return (
        Tables(spark, data_dir, **options)
        .store("book_contracts", "futures_levels")
        .panel_returns
    )
