"""Test which data the jobs shuffle and that task sizes stay bounded as the input feeds grow."""

import re
import statistics
from datetime import datetime
from itertools import groupby

import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from hedgerow.catalog import JOBS
from hedgerow.functions.statistics import pooled_sharpe_ratio_sql, sample_summary_sql
from hedgerow.operators import calendars, panels, quotes, ranking, universe
from hedgerow.operators.blocks import expand_to_book_days
from hedgerow.operators.scores import build_hedge_candidates
from hedgerow.plans.tables import LEVEL_TABLES, PANEL_TABLES, Tables
from hedgerow.session import build_sized_session
from tests.helpers import assert_same_rows, run_reference_query

BOOK_TABLES = [
    "constant_basis_bps",
    "constant_basis_return",
    "matched_legs",
    "trend_portfolio",
    "panel_returns",
    "sharpe_vs_gap",
    "short_breadth",
    "short_duration",
    "trend_short_leg",
    "contract_exclusion",
    "smoothing_frontier",
    "score_short_leg",
    "cumulative_score_basis",
    "turnover_summary",
]
BOOK_JOBS = [
    "hedge_rule_league",
    "rule_trading_costs",
    "rule_edge_bootstrap",
    "basis_tail_risk",
    "walk_forward_span",
    "duration_tracking",
    "rule_basis",
    "selection_vs_match",
    "duration_dispersion",
    "holding_histogram",
    "score_selection",
    "score_basis",
]
COPIED_JOBS = [
    "hedge_rule_league",
    "rule_trading_costs",
    "rule_edge_bootstrap",
    "basis_tail_risk",
    "walk_forward_span",
    "duration_tracking",
    "rule_basis",
    "selection_vs_match",
    "holding_periods",
    "duration_dispersion",
    "holding_histogram",
    "score_selection",
    "score_basis",
]
COPIED_TABLES = [
    "candidates",
    "score_short_leg",
    "cumulative_score_basis",
]
CALENDAR_JOBS = [
    "rule_trading_costs",
    "rule_edge_bootstrap",
    "basis_tail_risk",
    "walk_forward_span",
    "duration_tracking",
    "rule_basis",
    "selection_vs_match",
    "duration_dispersion",
    "holding_histogram",
    "score_selection",
    "score_basis",
]
PRICED_JOBS = [
    "basis_tail_risk",
    "walk_forward_span",
    "rule_basis",
    "score_basis",
]


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Tables(session, awkward_dir).store(*LEVEL_TABLES, *PANEL_TABLES)


@pytest.fixture
def shuffled(capsys):
    """Return a function that lists the input columns of each shuffle in a DataFrame's plan."""

    def get_shuffle_columns(df):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput .*: (.*)", capsys.readouterr().out
        )
        assert exchange_inputs
        return [set(re.findall(r"(\w+)#", line)) for line in exchange_inputs]

    return get_shuffle_columns


@pytest.fixture
def feeds_of_twelve_partitions(tables, monkeypatch):
    n_bytes = sum(
        size for files in tables.input_files.values() for size, _ in files.values()
    )
    monkeypatch.setattr("hedgerow.session._FEED_BYTES_PER_PARTITION", n_bytes // 12)


def test_sized_session_scales_partitions_without_mutating_original(tables):
    original_conf = tables.spark.conf.getAll
    assert build_sized_session(tables.spark, 1 << 20) is tables.spark
    for gigabytes in (1, 6):
        conf = build_sized_session(tables.spark, gigabytes << 30).conf
        assert conf.get("spark.sql.shuffle.partitions") == str(256 * gigabytes)
        assert (
            conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
            == "true"
        )
        assert conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert tables.spark.conf.getAll == original_conf


@pytest.mark.parametrize("whole_books", [True, False])
def test_block_expansion_matches_plain_joins(spark, whole_books):
    book_contracts = [
        (1, "A", "X"),
        (1, "B", "X"),
        (2, "A", "unquoted"),
        (3, "unquoted", "X"),
    ]
    book_contracts = spark.createDataFrame(
        book_contracts, "book_id bigint, contract string, index_code string"
    )
    days_df = (
        spark.range(-130, 130)
        .selectExpr("id", "date_from_unix_date(int(id)) AS trade_date")
        .repartition(3)
    )
    futures_df = days_df.filter("id % 3 <> 1").selectExpr(
        "explode(array('A', 'B')) AS contract",
        "trade_date",
        "id AS px",
        "nullif(id % 5, 0) AS ctd_dur",
    )
    index_df = days_df.filter("id % 7 <> 2 AND id < 64").selectExpr(
        "'X' AS index_code", "trade_date", "-id AS mod_dur"
    )
    gaps_df = book_contracts.crossJoin(
        days_df.filter("id % 3 = 1").select("trade_date")
    )
    expected_df = (
        book_contracts.join(futures_df.selectExpr("*", "true AS quoted"), "contract")
        .unionByName(
            gaps_df.selectExpr("*", "false AS quoted"), allowMissingColumns=True
        )
        .join(index_df, ["index_code", "trade_date"], "left")
        .selectExpr("*", "mod_dur IS NOT NULL AS indexed")
    )
    assert_same_rows(
        expand_to_book_days(
            book_contracts, futures_df, index_df, gaps_df, whole_books
        ).select(expected_df.columns),
        expected_df,
    )


@pytest.mark.parametrize("name", BOOK_TABLES)
def test_table_does_not_shuffle_daily_book_rows(tables, shuffled, name):
    assert not [
        columns
        for columns in shuffled(getattr(tables, name))
        if {"book_id", "trade_date"} <= columns
    ]


@pytest.mark.parametrize("job", BOOK_JOBS)
def test_job_does_not_shuffle_daily_book_rows(tables, shuffled, job):
    result_df = JOBS[job](tables.spark, tables.data_dir, out_dir=tables.out_dir)
    assert not [
        columns
        for columns in shuffled(result_df)
        if {"book_id", "trade_date"} <= columns
    ]


def test_volatility_join_does_not_shuffle_rule_returns(tables, shuffled):
    assert not [
        columns
        for columns in shuffled(tables.regime_performance)
        if "hedge_rule" in columns
    ]


@pytest.mark.parametrize(
    "values",
    [[0.3, -0.1, 0.2, 0.7, 0.0], [1e3 + i * 1e-3 for i in range(7)], [0.1] * 5, [0.4]],
)
def test_pooled_sharpe_ratio_matches_full_sample(spark, values):
    df = spark.createDataFrame(
        [(i % 3, value) for i, value in enumerate(values)], "part int, x double"
    )
    summaries_df = df.groupBy("part").agg(expr(f"{sample_summary_sql('x')} AS summary"))
    pooled = (
        summaries_df.selectExpr("collect_list(summary) AS parts")
        .selectExpr(pooled_sharpe_ratio_sql("parts"))
        .first()[0]
    )
    if len(set(values)) == 1:
        assert pooled is None
    else:
        assert pooled == pytest.approx(
            statistics.mean(values) / statistics.stdev(values) * 252**0.5, rel=1e-9
        )


def test_book_partition_count_scales_with_feed_size(
    tables, feeds_of_twelve_partitions, capsys
):
    JOBS["holding_periods"](
        tables.spark, tables.data_dir, out_dir=tables.out_dir
    ).explain()
    assert re.findall(
        r"hashpartitioning\(book_id#\d+L, (\d+)\), REPARTITION", capsys.readouterr().out
    ) == ["12"]


def filter_daily_result_shuffles(shuffles):
    """Return the shuffles that contain contract trends or returns at daily granularity."""
    return [
        columns
        for columns in shuffles
        if "trade_date" in columns and columns & {"trend", "rtn", "tsy_rtn"}
    ]


@pytest.mark.parametrize("job", COPIED_JOBS)
def test_job_replicates_series_without_shuffling_daily_results(tables, shuffled, job):
    assert not filter_daily_result_shuffles(
        shuffled(JOBS[job](tables.spark, tables.data_dir, out_dir=tables.out_dir))
    )


@pytest.mark.parametrize("name", COPIED_TABLES)
def test_table_replicates_series_without_shuffling_daily_results(
    tables, shuffled, name
):
    assert not filter_daily_result_shuffles(shuffled(getattr(tables, name)))


def test_hot_contract_is_replicated_across_partitions(tables):
    book_contracts_df = tables.spark.range(900).selectExpr(
        "id AS book_id", "string(IF(id % 3 = 0, 0, id)) AS contract"
    )
    prices_df = tables.spark.range(900).selectExpr(
        "string(id) AS contract",
        "explode(sequence(DATE '2024-01-01', DATE '2024-01-03')) AS trade_date",
        "id AS px",
    )
    expanded_df = expand_to_book_days(book_contracts_df, prices_df, popular=["0"])
    assert_same_rows(
        expanded_df,
        book_contracts_df.join(prices_df, "contract").select(expanded_df.columns),
    )
    contract_partitions = expanded_df.select("contract", spark_partition_id()).collect()
    assert (
        len(
            {
                partition_id
                for contract, partition_id in contract_partitions
                if contract == "0"
            }
        )
        > 2
    )


def test_hot_contract_count_is_capped(spark):
    book_contracts_df = spark.createDataFrame(
        list(enumerate("AAAAAABBBC")), "book_id bigint, contract string"
    )
    assert {
        row.contract
        for row in universe.popular_contracts(book_contracts_df, 2).collect()
    } == {"A", "B"}
    assert [
        row.contract
        for row in universe.popular_contracts(
            book_contracts_df, 2, most_popular=2
        ).collect()
    ] == ["A"]


def test_daily_closes_are_grouped_by_ticker_and_preserve_timestamps(spark):
    # Include a pre-epoch timestamp and one in the session time zone's DST gap.
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(1970, 1, 1),
        datetime(2024, 9, 29, 2, 30),
    ]
    latest = [(ticker, ts, 2, 1.5) for ticker in "ABC" for ts in timestamps]
    superseded = [
        (ticker, ts.replace(hour=0), 3 if ts.hour else 1, 9.0)
        for ticker, ts, _, _ in latest
    ]
    schema = "ticker string, quote_ts timestamp_ntz, quote_id bigint, px_last double"
    raw_df = (
        spark.createDataFrame(latest + superseded, schema)
        .selectExpr("*", "quote_ts AS received_at")
        .coalesce(1)
    )
    closes = quotes.get_daily_closes(
        quotes.normalise_quotes(raw_df, "futures_prices"), ["ticker"], {"px": "true"}
    ).collect()
    assert sorted((row.ticker, *row.px) for row in closes) == latest
    assert all(row.trade_date == row.px.quote_ts.date() for row in closes)
    assert sorted(ticker for ticker, _ in groupby(row.ticker for row in closes)) == [
        "A",
        "B",
        "C",
    ]


def test_stored_trends_combine_with_levels_in_one_shuffle(tables, shuffled):
    tables_with_grid = Tables(tables.spark, tables.data_dir, tables.out_dir).store(
        *LEVEL_TABLES, "trend_grid"
    )
    assert (
        len(
            [
                columns
                for columns in shuffled(tables_with_grid.contract_days)
                if "px" in columns
            ]
        )
        == 1
    )
    assert_same_rows(tables_with_grid.contract_days, tables.contract_days)


def test_stored_tables_are_compressed_with_zstd(tables):
    assert {file.split(".")[-2] for file in tables.futures_levels.inputFiles()} == {
        "zstd"
    }


@pytest.mark.parametrize(("configured", "megabytes"), [("128m", 16), ("4m", 4)])
def test_input_partition_size_is_capped_for_large_feeds(spark, configured, megabytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", configured)
    assert build_sized_session(session, 6 << 30).conf.get(
        "spark.sql.files.maxPartitionBytes"
    ) == str(megabytes << 20)


def test_selection_vs_match_needs_no_shuffle_with_stored_choices(tables, capsys):
    comparison_df = (
        Tables(tables.spark, tables.data_dir, tables.out_dir)
        .store(*LEVEL_TABLES, "span_choices")
        .selection_vs_match
    )
    comparison_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(
        comparison_df, run_reference_query(tables.data_dir, "selection_vs_match")
    )


@pytest.fixture(scope="module")
def fixed_plans(spark):
    """Return a session with adaptive query execution disabled so plan metrics are easy to inspect."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def run_and_sum_metric(df, metric_name):
    """Execute a DataFrame and sum a metric over all nodes of its physical plan."""

    def sum_subtree(node):
        node_metric = node.metrics().get(metric_name)
        children = node.children()
        children_total = sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )
        return children_total + (
            node_metric.get().value() if node_metric.isDefined() else 0
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def test_daily_closes_pack_multiple_days_per_shuffle_record(fixed_plans):
    days_df = fixed_plans.range(-140, 140, numPartitions=2).filter("id % 5 <> 0")
    raw_df = days_df.selectExpr("id", "explode(array('A', 'B')) AS ticker").selectExpr(
        "id AS quote_id",
        "timestampadd(DAY, id, TIMESTAMP_NTZ '1970-01-01 15:00:00') AS quote_ts",
        "ticker",
        "IF(id % 3 = 0, 'x', 'y') AS field_name",
        "id / 8 AS field_value",
        "quote_ts AS received_at",
    )
    field_filters = {"x": "field_name = 'x'", "y": "field_name = 'y'"}
    risk_df = quotes.normalise_quotes(raw_df, "futures_risk")
    closes_df = quotes.get_daily_closes(risk_df, ["ticker"], field_filters)
    assert run_and_sum_metric(closes_df, "shuffleRecordsWritten") == 2 * 20
    expected_exprs = (
        f"IF({condition}, {quotes.RANKED_QUOTE}, NULL)"
        for condition in field_filters.values()
    )
    assert sorted(closes_df.collect()) == sorted(
        risk_df.selectExpr("trade_date", "ticker", *expected_exprs).collect()
    )


@pytest.mark.parametrize("job", CALENDAR_JOBS)
def test_job_does_not_shuffle_book_calendars(tables, shuffled, job):
    result_df = JOBS[job](tables.spark, tables.data_dir, out_dir=tables.out_dir)
    assert not [
        columns for columns in shuffled(result_df) if {"book_id", "period"} <= columns
    ]


@pytest.mark.parametrize("whole_books", [True, False])
def test_calendar_gaps_match_for_small_and_large_books(spark, whole_books):
    quote_days = {
        "A": [-70, -1, 0, 63, 64, 300],
        "B": [-1, 1, 130],
        "C": [299, 301],
        "unquoted": [],
    }
    books = {1: ["A", "B", "C", "unquoted"], 2: ["B", "C"], 3: ["A"], 4: ["unquoted"]}
    book_contracts = [
        (book_id, contract)
        for book_id, contracts in books.items()
        for contract in contracts
    ]
    quoted_df = spark.createDataFrame(
        [(contract, day) for contract in quote_days for day in quote_days[contract]],
        "contract string, day int",
    )
    gaps_df = calendars.unquoted_days(
        spark.createDataFrame(book_contracts, "book_id bigint, contract string"),
        quoted_df.selectExpr("contract", "date_from_unix_date(day) AS trade_date"),
        whole_books,
    )
    assert sorted(
        map(
            tuple,
            gaps_df.selectExpr(
                "book_id", "contract", "unix_date(trade_date)"
            ).collect(),
        )
    ) == sorted(
        (book_id, contract, day)
        for book_id, contract in book_contracts
        for day in {day for other in books[book_id] for day in quote_days[other]}
        if quote_days[contract]
        and day > quote_days[contract][0]
        and day not in quote_days[contract]
    )


@pytest.mark.parametrize("job", PRICED_JOBS)
def test_job_replicates_prices_instead_of_returns(tables, shuffled, job):
    result_df = JOBS[job](tables.spark, tables.data_dir, out_dir=tables.out_dir)
    assert not [columns for columns in shuffled(result_df) if "rtn" in columns]


def test_returns_round_trip_exactly_through_price_encoding(spark):
    prices_df = spark.createDataFrame(
        list(enumerate([101.3, 0.0, 99.7, -2.1, 1e-9, 7.0])), "day int, px double"
    )
    levels_df = prices_df.selectExpr(
        "'A' AS contract",
        "date_from_unix_date(day * 50) AS trade_date",
        "px",
        "4D AS ctd_dur",
    )
    returns_df = panels.contract_returns(levels_df)
    expected_df = returns_df.selectExpr("*", "rtn IS NOT NULL AS has_rtn")
    assert_same_rows(
        panels.decode_returns_from_prices(panels.encode_returns_as_prices(returns_df)),
        expected_df,
        tolerance=0,
    )


def test_hot_contract_replication_has_low_shuffle_overhead(fixed_plans):
    n_books, n_days = 300, 6400
    book_contracts_df = fixed_plans.range(n_books).selectExpr(
        "id AS book_id", "'A' AS contract"
    )
    trends_df = fixed_plans.range(n_days).selectExpr(
        "'A' AS contract",
        "date_from_unix_date(int(id)) AS trade_date",
        "sin(id) AS trend",
    )
    expanded_df = expand_to_book_days(
        book_contracts_df.localCheckpoint(),
        trends_df.localCheckpoint(),
        whole_books=True,
        popular=["A"],
    )
    checksum_exprs = [count("*"), expr("bit_xor(xxhash64(trade_date, trend))")]
    checksums_df = expanded_df.groupBy("book_id").agg(*checksum_exprs)
    assert (
        run_and_sum_metric(checksums_df, "shuffleBytesWritten") < 2 * n_books * n_days
    )
    expected_checksum = trends_df.agg(*checksum_exprs).first()
    assert sorted(map(tuple, checksums_df.collect())) == [
        (book_id, *expected_checksum) for book_id in range(n_books)
    ]


@pytest.mark.parametrize(
    ("configured", "megabytes"), [(None, 16), ("256m", 16), ("8m", 8)]
)
def test_advisory_partition_size_is_capped_for_large_feeds(
    spark, configured, megabytes
):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if configured:
        session.conf.set(conf_key, configured)
    assert build_sized_session(session, 6 << 30).conf.get(conf_key) == str(
        megabytes << 20
    )


@pytest.mark.parametrize(("whole_books", "popular"), [(True, ["A"]), (False, None)])
def test_pruning_to_index_date_range_preserves_candidates(spark, whole_books, popular):
    def make_series_df(key_col, value_col, days_by_key):
        df = spark.createDataFrame(
            [(key, day) for key in days_by_key for day in days_by_key[key]],
            f"{key_col} string, day int",
        )
        return df.selectExpr(
            key_col, "date_from_unix_date(day) AS trade_date", f"day / 8 AS {value_col}"
        )

    book_contracts = [
        (1, "A", "X"),
        (1, "B", "X"),
        (1, "C", "X"),
        (2, "B", "X"),
        (3, "A", "unquoted"),
    ]
    book_contracts = spark.createDataFrame(
        book_contracts, "book_id bigint, contract string, index_code string"
    ).localCheckpoint()
    # Each calendar's last date before the index starts is several blocks earlier.
    quote_days = {
        "A": [-200, -100, 10, 330, 331, 400, 900],
        "B": [-200, -70, 330, 400, 401, 700],
        "C": [-300, -200],
    }
    futures_df = make_series_df("contract", "ctd_dur", quote_days).localCheckpoint()
    index_df = make_series_df(
        "index_code", "mod_dur", {"X": [325, 330, 331, 400]}
    ).localCheckpoint()
    inputs = (
        book_contracts,
        futures_df,
        calendars.unquoted_days(book_contracts, futures_df).localCheckpoint(),
        index_df,
        whole_books,
        popular,
    )
    pruned_df = calendars.align_to_book_calendar(
        *inputs, within_index=True
    ).localCheckpoint()
    replicated_rows = (
        pruned_df.filter("quoted AND contract = 'A'")
        .selectExpr("book_id", "unix_date(trade_date)")
        .collect()
    )
    assert sorted(map(tuple, replicated_rows)) == [
        (1, 10),
        (1, 330),
        (1, 331),
        (1, 400),
    ]
    assert_same_rows(
        build_hedge_candidates(pruned_df),
        build_hedge_candidates(calendars.align_to_book_calendar(*inputs)),
        tolerance=0,
    )


def test_selection_vs_match_prunes_to_index_date_range(tables, shuffled):
    assert [
        columns
        for columns in shuffled(tables.selection_vs_match)
        if {"book_id", "_last_period"} <= columns
    ]


def test_pruning_spread_column_reduces_shuffle_and_preserves_dates(fixed_plans):
    raw_df = fixed_plans.range(9000, numPartitions=2).selectExpr(
        "id AS quote_id",
        "timestampadd(DAY, id div 3, TIMESTAMP_NTZ '2010-01-01 15:00:00') AS quote_ts",
        "element_at(array('XTRUU', 'XMD', 'XOAS'), int(id % 3) + 1) AS ticker",
        "'PX_LAST' AS field_name",
        "IF(id % 31 = 0, double('nan'), sin(id)) AS field_value",
        "quote_ts AS received_at",
    )
    index_quotes_df = quotes.normalise_quotes(raw_df, "index_quotes")
    full_df = panels.index_levels(index_quotes_df)
    pruned_df = panels.index_levels(index_quotes_df, without=["oas"])
    assert run_and_sum_metric(
        pruned_df, "shuffleBytesWritten"
    ) < 0.8 * run_and_sum_metric(full_df, "shuffleBytesWritten")
    assert_same_rows(pruned_df, full_df.drop("oas"), tolerance=0)


def test_index_returns_match_returns_from_unpruned_levels(tables):
    assert_same_rows(
        tables.index_returns, panels.index_returns(tables.index_levels), tolerance=0
    )


@pytest.fixture(scope="module")
def mixed_books(tables):
    """Return tables whose largest books exceed the per-task contract limit."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "hedgerow.plans.tables.CONTRACTS_PER_TASK", tables.largest_book - 1
        )
        mixed_tables = Tables(tables.spark, tables.data_dir, tables.out_dir).store(
            *LEVEL_TABLES
        )
        assert len(mixed_tables._candidates_by_size) == 2
    return mixed_tables


def get_plan_root_name(df):
    return df._jdf.queryExecution().optimizedPlan().nodeName()


def test_holding_histogram_needs_no_extra_sort(tables, capsys):
    def count_sorts(df):
        df.explain()
        return capsys.readouterr().out.count("- Sort [")

    assert (
        count_sorts(tables.holding_histogram) == count_sorts(tables.holding_periods) > 0
    )


def test_holding_histogram_unions_small_and_large_books_after_binning(mixed_books):
    assert get_plan_root_name(mixed_books.holding_histogram) == "Union"
    assert_same_rows(
        mixed_books.holding_histogram,
        run_reference_query(mixed_books.data_dir, "holding_histogram"),
    )


def test_book_partition_count_scales_with_listing_count(tables, monkeypatch, capsys):
    monkeypatch.setattr("hedgerow.plans.tables.LISTINGS_PER_TASK", 1)
    result_df = JOBS["score_selection"](
        tables.spark, tables.data_dir, out_dir=tables.out_dir
    )
    result_df.explain()
    (n_partitions,) = map(
        int,
        re.findall(
            r"hashpartitioning\(book_id#\d+L, (\d+)\), REPARTITION",
            capsys.readouterr().out,
        ),
    )
    assert 8 < tables.book_contracts.count() <= n_partitions
    assert n_partitions % 8 == 0
    assert_same_rows(result_df, run_reference_query(tables.data_dir, "score_selection"))


def test_null_scores_are_filtered_before_ranking(fixed_plans):
    candidates_df = fixed_plans.range(1000).selectExpr(
        "id div 100 AS book_id",
        "DATE '2024-01-02' AS trade_date",
        "string(id) AS contract",
        "id AS number",
    )
    selected_df = ranking.select_lowest_per_rule(
        candidates_df, {"sparse": "IF(number % 10 = 3, number, NULL)"}
    )
    assert run_and_sum_metric(selected_df, "shuffleRecordsWritten") == 100
    assert sorted(row.score for row in selected_df.collect()) == list(
        range(3, 1000, 100)
    )
