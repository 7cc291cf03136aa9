"""Tests for quote validation, daily deduplication and the daily tables built from the cleaned quotes."""

import math

import pytest
from pyspark.errors import PySparkException

from hedgerow.operators import calendars, quotes
from hedgerow.plans import market_data
from hedgerow.plans.tables import Tables
from tests.helpers import assert_same_rows, run_reference_query, collect_in_date_order
from tests.market import MarketBuilder, weekdays

DAYS = weekdays(5)


def test_clean_quotes_keeps_latest_valid_quote(spark, tmp_path):
    market = MarketBuilder()
    market.future("AB Fut", DAYS[0], 100.0, hour=16, copies=2)
    market.future("AB Fut", DAYS[0], 101.0, hour=16)
    market.future("AB Fut", DAYS[0], 102.0, hour=9)
    market.future("AB Fut", DAYS[0], math.nan, hour=23)
    [row] = market_data.clean_quotes(spark, market.write(tmp_path)).collect()
    assert (row.quote_value, row.quote_id) == (101.0, 2)


def test_every_raw_row_is_valid_or_quarantined(spark, awkward_dir, tmp_path):
    rejects = market_data.quote_rejects(spark, awkward_dir, out_dir=tmp_path).toPandas()
    tables = Tables(spark, awkward_dir, tmp_path)
    quarantine = tables.stored("quarantine").read()
    assert {
        "quote_ts",
        "px_last",
        "field_name",
        "field_value",
        "received_at",
        "reason",
    } < set(quarantine.columns)
    assert set(rejects["reason"]) == {
        "no_time",
        "no_root",
        "no_field",
        "no_value",
        "infinite_value",
    }
    n_invalid = (
        tables.all_quotes.count() - tables.all_quotes.where(quotes.IS_VALID).count()
    )
    assert quarantine.count() == rejects["n_copies"].sum() == n_invalid


def test_strict_mode_fails_only_on_duplicate_keys(spark, tmp_path):
    market = MarketBuilder()
    market.future("AB Fut", DAYS[0], 100.0, 5.0, 0.5)
    market.future("AB Fut", DAYS[0], math.inf)
    unique_quotes = Tables(spark, market.write(tmp_path / "unique")).all_quotes
    assert_same_rows(
        quotes.clean_quotes_strict(unique_quotes), quotes.clean_quotes(unique_quotes)
    )
    market.future("AB Alt", DAYS[0], 100.0)
    with pytest.raises(
        PySparkException,
        match="repeated daily key: futures_prices AB PX_LAST 2024-01-01",
    ):
        market_data.repeated_key_audit(
            spark, market.write(tmp_path / "repeated"), strict=True
        )


def test_audit_distinguishes_duplicates_from_corrections(spark, tmp_path):
    market = MarketBuilder()
    market.future("AB Fut", DAYS[0], 0.0, copies=2)
    market.future("AB Fut", DAYS[0], -0.0)
    market.future("AB Fut", DAYS[0], 3.0)
    [row] = market_data.repeated_key_audit(spark, market.write(tmp_path)).collect()
    assert (row.n_rows, row.n_quotes, row.n_values, row.min_value, row.max_value) == (
        4,
        3,
        2,
        0.0,
        3.0,
    )


def test_zero_duration_row_is_dropped_but_used_for_next_price_change(spark, tmp_path):
    market = MarketBuilder()
    for day, px, duration in zip(
        DAYS, [100.0, 102.0, 103.0, 107.0], [4.0, 4.0, 0.0, 2.0]
    ):
        market.future("AB Fut", day, px, duration, 0.5)
    panel = market_data.futures_panel(spark, market.write(tmp_path))
    assert collect_in_date_order(panel, "trade_date") == [DAYS[1], DAYS[3]]
    assert collect_in_date_order(panel, "px_bps") == [0.5, 2.0]


def test_panel_joins_on_full_ticker_and_levels_join_on_root(spark, tmp_path):
    market = MarketBuilder()
    market.book(1, "IX", ["AB"])
    for day in DAYS[:2]:
        market.future("AB Fut", day, 100.0, 4.0, 0.5)
    market.future("AB Alt", DAYS[1], 200.0, hour=20)
    data_dir = market.write(tmp_path)
    assert collect_in_date_order(market_data.futures_panel(spark, data_dir), "px") == [
        100.0
    ]
    assert collect_in_date_order(market_data.futures_levels(spark, data_dir), "px") == [
        100.0,
        200.0,
    ]


def test_missing_index_level_also_drops_next_day(spark, tmp_path):
    market = MarketBuilder()
    for i, day in enumerate(DAYS[:4]):
        market.index("NOPX", day, None if i == 1 else 100.0, 5.0, 0.4)
        market.index("NOOAS", day, 100.0, 5.0, None if i == 1 else 0.4)
    series = market_data.index_series(spark, market.write(tmp_path))
    assert (
        collect_in_date_order(series.where("index_code = 'NOPX'"), "trade_date")
        == DAYS[3:4]
    )
    assert (
        collect_in_date_order(series.where("index_code = 'NOOAS'"), "trade_date")
        == DAYS[2:4]
    )


@pytest.mark.parametrize(
    "fill, returns",
    [(True, [None, 0, 0.1, 0.1, 0]), (False, [None, None, None, 0.1, None])],
)
def test_returns_across_a_gap(spark, tmp_path, fill, returns):
    market = MarketBuilder()
    market.book(1, "IX", ["GAPS", "FULL"])
    for day, px in zip(weekdays(6), [None, 100.0, None, 110.0, 121.0, None]):
        market.future("GAPS", day, px, 4.0)
        market.future("FULL", day, 100.0, 4.0)
    tables = Tables(spark, market.write(tmp_path))
    aligned_df = calendars.align_to_book_calendar(
        tables.book_contracts, tables.contract_returns, tables.unquoted_days
    )
    returns_df = calendars.panel_returns(aligned_df, fill).where("contract = 'GAPS'")
    assert collect_in_date_order(returns_df, "rtn") == pytest.approx(returns)


def test_coverage_estimates_are_close_to_exact_counts(spark, awkward_dir, tmp_path):
    market = MarketBuilder()
    for i in range(1500):
        for day in weekdays(1 + i % 22):
            market.future(f"R{i} Fut", day, 100.0, copies=1 + i % 2)
    for data_dir in (awkward_dir, market.write(tmp_path)):
        valid_quotes = run_reference_query(data_dir, "usable_quotes").to_pandas()
        quotes_by_feed_month = valid_quotes.groupby(
            ["feed", valid_quotes["trade_date"].map(lambda day: day.replace(day=1))]
        )
        estimates = market_data.feed_coverage_estimate(spark, data_dir).collect()
        assert len(estimates) == len(quotes_by_feed_month)
        for row in estimates:
            month_quotes = quotes_by_feed_month.get_group((row.feed, row.month_start))
            root_days = month_quotes[["ticker_root", "trade_date"]].drop_duplicates()
            assert row.n_rows == len(month_quotes)
            assert row.approx_roots == pytest.approx(
                month_quotes["ticker_root"].nunique(), rel=0.03
            )
            assert row.approx_root_days == pytest.approx(len(root_days), rel=0.03)
