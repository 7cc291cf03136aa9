"""Test the hedge rule robustness studies against hand-computed and brute-force results."""

import statistics
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from hedgerow.operators import league, performance, risk, robustness
from hedgerow.plans import market_data, studies
from hedgerow.sources.stored import StoredTable
from tests.market import MarketBuilder, make_edge_case_market, weekdays

RETURNS_SCHEMA = "book_id bigint, hedge_rule string, trade_date date, basis_rtn double"


def make_returns_df(spark, **returns_by_rule):
    rows = [
        (1, rule, *pair)
        for rule, returns in returns_by_rule.items()
        for pair in zip(weekdays(len(returns)), map(float, returns))
    ]
    return spark.createDataFrame(rows[::-1], RETURNS_SCHEMA)


def sharpe(returns):
    return np.mean(returns, axis=-1) / np.std(returns, axis=-1, ddof=1) * 252**0.5


def test_drawdown_is_measured_from_running_peak(spark):
    cumulative_df = make_returns_df(
        spark, rises=[1, 2], falls=[-1, 3, 0.5, 2, 0.5, 2.5]
    )
    curves_df = cumulative_df.withColumnsRenamed(
        {"hedge_rule": "strategy", "basis_rtn": "cum_spread"}
    )
    drawdowns = sorted(
        performance.compute_spread_drawdowns(curves_df).drop("book_id").collect()
    )
    assert drawdowns == [
        ("falls", 2.5, 2.5, date(2024, 1, 3), 0.5),
        ("rises", 2, 0, None, 0),
    ]


def test_contract_switch_incurs_costs_on_both_positions(spark):
    rows = [
        (1, "match", *row)
        for row in zip(weekdays(3), [0.01, 0.02, 0.03], "AAB", [0.5, 0.4, 0.5])
    ]
    basis_df = spark.createDataFrame(
        rows, f"{RETURNS_SCHEMA}, contract string, tsy_weight double"
    )
    # Daily turnover is 0.5, 0.1 and 0.9.
    expected = (3, 0.5 * 252, 2 * 252**0.5, sharpe([0.005, 0.019, 0.021]), 0.06 / 1.5)
    assert performance.rule_trading_costs(basis_df, cost=0.01).first()[
        2:
    ] == pytest.approx(expected)


def test_mean_duration_gap_ignores_nulls(spark):
    rows = [
        (1, "signal", 3.0, 5.0),
        (1, "signal", 6.0, 5.0),
        (1, "signal", None, 5.0),
        (1, "B", None, 5.0),
    ]
    legs_df = spark.createDataFrame(
        rows, "book_id bigint, contract string, ctd_dur double, mod_dur double"
    )
    gaps_df = performance.mean_duration_gap(legs_df, legs_df.where("ctd_dur = 6"))
    assert sorted(gaps_df.collect()) == [
        (1, "signal", 1, 1.0),
        (1, "signal (contract)", 2, 1.5),
    ]


def test_detects_spikes_on_latest_day_and_adjacent_to_zero_price(spark, tmp_path):
    market, days = MarketBuilder(), weekdays(12)
    prices_by_root = {
        "LAST": [90, 91, 910],
        "ZERO": [90, 91, 0, 900, 92],
        "OVER": [90, 91, 9, 92],
        "OLD": [9] * 10,
    }
    for root, prices in prices_by_root.items():
        for day, px in zip(days, prices):
            market.future(f"{root} Fut", day, float(px))
    anomalies_df = market_data.price_anomalies(spark, market.write(tmp_path)).select(
        "contract", "first_date", "kind"
    )
    assert sorted(anomalies_df.collect()) == [
        ("LAST", days[2], "spike"),
        ("OLD", days[0], "stale"),
        ("OVER", days[2], "spike"),
        ("ZERO", days[2], "not_positive"),
        ("ZERO", days[3], "spike"),
    ]


def test_walk_forward_selects_best_span_from_prior_months(spark):
    january = [0.01, 0.02] * 11 + [0.01]
    february = [0.5] * 21
    march = [0.1, 0.1]
    basis_df = make_returns_df(
        spark,
        ratio_0=january + [0] * 23,
        ratio_5=[-rtn for rtn in january] + february + march,
    )
    selected = (
        league.walk_forward_span(basis_df, 2, min_train_days=20)
        .orderBy("month_start")
        .collect()
    )
    assert [(row.month_start.month, row.span, row.n_train) for row in selected] == [
        (2, 0, 23),
        (3, 0, 44),
    ]
    assert selected[0].train_sharpe == pytest.approx(
        statistics.mean(january) / statistics.stdev(january) * 252**0.5
    )
    tied = league.walk_forward_span(
        make_returns_df(spark, ratio_0=january + march, ratio_5=january + march), 2, 20
    ).first()
    assert (tied.span, tied.n_days, tied.month_rtn) == (5, 2, pytest.approx(0.21))


@pytest.fixture(scope="module")
def clashing_dir(tmp_path_factory):
    """Write the edge-case market with contract names that collide with fixed report labels."""
    market = make_edge_case_market()
    root_renames = {
        "AA02": "Adaptive",
        "AA10": "signal",
        "aa05": "Trend",
        "STALE": "mtge_signal",
        "OPENS": "Benchmark",
    }
    for row in (
        row for rows in market.rows.values() for row in rows if row.get("ticker")
    ):
        root, separator, suffix = row["ticker"].partition(" ")
        row["ticker"] = root_renames.get(root, root) + separator + suffix
    return market.write(tmp_path_factory.mktemp("clashing"))


def test_only_pareto_optimal_spans_are_efficient(spark):
    spans = {
        1: ([1, 2, 3], "ABA", 1.0),
        2: ([1, 2, 3], "ABA", 1 + 1e-10),
        3: ([1, 2, 3], "ABA", 2.0),
        4: ([1, 2, 3], "ABA", None),
        5: ([1, -2, 3], "AAA", 3.0),
        6: ([1, 1, 1], "AAA", 3.0),
    }
    rows = [
        (1, f"ratio_{span}", day, float(rtn), contract, gap, 0.0)
        for span, (returns, contracts, gap) in spans.items()
        for day, rtn, contract in zip(weekdays(3), returns, contracts)
    ]
    basis_df = spark.createDataFrame(
        rows, f"{RETURNS_SCHEMA}, contract string, ctd_dur double, mod_dur double"
    )
    assert {
        row.span
        for row in league.smoothing_frontier(basis_df, len(spans)).collect()
        if row.efficient
    } == {1, 2, 5}


def test_quote_received_at_8am_cutoff_is_excluded_that_day(spark, tmp_path):
    market, days = MarketBuilder(), weekdays(7)
    market.book(1, "IX", ["AB", "CD"])
    for day in days:
        market.index("IX", day, 2000.0, 5.0, 0.4)
    market.future("AB Fut", days[0], 100.0, 3.0)
    market.future("CD Fut", days[0], 100.0, 5.0, received=datetime(2024, 1, 2, 8))
    backtest_df = studies.point_in_time_backtest(
        spark, market.write(tmp_path / "data"), tmp_path / "out"
    )
    live_df = (
        backtest_df.where("data_view = 'live'")
        .orderBy("trade_date")
        .select("trade_date", "contract")
    )
    assert live_df.collect() == [(days[1], "AB"), *((day, "CD") for day in days[2:6])]
    assert StoredTable(
        spark, tmp_path / "out" / "view_disagreements"
    ).read().collect() == [(1, days[1], "AB", "CD")]


def test_excluding_unselected_lowest_score_can_change_tie_break(spark):
    trends = {"C": 0.0, "B": 0.8e-9, "A": 1.6e-9}
    rows = [(1, date(2024, 1, 1), *pair) for pair in trends.items()]
    candidates_df = spark.createDataFrame(
        rows, "book_id bigint, trade_date date, contract string, trend double"
    )
    constant_exprs = [
        f"1D AS {name}"
        for name in ("rtn", "mbs_rtn", "ctd_dur", "lag_ctd_dur", "lag_mod_dur")
    ]
    choices_df = robustness.select_fallback_contracts(
        candidates_df.selectExpr("*", "true AS quoted", *constant_exprs), ["trend"]
    )
    changes_df = robustness.contract_exclusion(choices_df, candidates_df).select(
        "barred_contract", "n_changed"
    )
    assert dict(changes_df.collect()) == {"A": 0, "B": 1, "C": 1}


def test_tail_risk_counts_tied_losses_separately(spark):
    risk_df = risk.tail_risk(
        make_returns_df(spark, match=[-4, -4, 1, -4, -9, -9, 0, 0, 0]),
        window=3,
        n_worst=2,
    )
    assert [row[3:] for row in risk_df.orderBy("trade_date").collect()] == [
        (4, 4, 4, False, 0),
        (9, 4, 4, True, 1),
        (9, 4, 6.5, True, 2),
        (0, 9, 9, False, 2),
        (0, 9, 9, False, 1),
        (0, 0, 4.5, False, 0),
    ]


def test_bootstrap_sharpe_difference_is_zero_for_constant_returns(spark):
    basis_df = make_returns_df(
        spark, match=[0.1] * 61, trend=[0.3] * 61, logistic=np.arange(61)
    )
    baseline, repartitioned = (
        sorted(risk.bootstrap_sharpe_difference(df).collect())
        for df in (basis_df, basis_df.repartition(5))
    )
    assert (
        baseline == repartitioned
        and baseline[1][1:] == ("trend", 61, 0, 0, 0, 0)
        and baseline[0].win_share == 1
    )
    assert (
        risk.bootstrap_sharpe_difference(
            make_returns_df(spark, match=[0.1], trend=[0.2])
        ).collect()
        == []
    )
