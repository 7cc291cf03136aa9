"""Tests for hedge weights, scores, selection and turnover, using inputs small enough to verify by hand."""

import math
import statistics

import pytest

from hedgerow.operators import (
    basis,
    hedges,
    league,
    ranking,
    scores,
    selection,
    turnover,
)
from hedgerow.plans import evaluation
from hedgerow.plans.tables import PANEL_TABLES, Tables
from tests.helpers import assert_same_rows, run_reference_query
from tests.market import weekdays

DAY = weekdays(1)[0]


def make_single_day_df(spark, columns, **values_by_contract):
    rows = [
        (1, DAY, contract, *values) for contract, values in values_by_contract.items()
    ]
    schema = ", ".join(
        [
            "book_id bigint, trade_date date, contract string",
            *(f"{name} double" for name in columns),
        ]
    )
    return spark.createDataFrame(rows, schema)


def collect_by_contract(df, column):
    return dict(df.select("contract", column).collect())


def test_weights_are_duration_neutral(spark):
    legs = make_single_day_df(
        spark,
        ["mod_dur", "ctd_dur"],
        plain=(4.0, 6.0),
        opposite=(-2.0, 2.0),
        negative=(-1.0, 5.0),
    )
    weights = collect_by_contract(hedges.with_neutral_weights(legs), "mbs_weight")
    assert weights == {"plain": 0.6, "opposite": None, "negative": 1.25}


def test_out_of_bounds_weights_are_null_not_clamped(spark):
    legs = make_single_day_df(
        spark,
        ["mod_dur", "ctd_dur"],
        beyond=(1.0, 19.0),
        edge=(1.0, 9.0),
        unknown=(1.0, None),
    )
    strict_df, loose_df = (
        hedges.with_bounded_weights(legs, bound) for bound in (0.1, 0.01)
    )
    assert collect_by_contract(strict_df, "feasible") == {
        "beyond": False,
        "edge": True,
        "unknown": False,
    }
    assert collect_by_contract(strict_df, "mbs_weight") == {
        "beyond": None,
        "edge": 0.9,
        "unknown": None,
    }
    assert collect_by_contract(loose_df, "mbs_weight")["beyond"] == 0.95


def test_logistic_and_ratio_scores_rank_duration_gaps_in_opposite_order(spark):
    columns = ["trend", "lag_gap"]
    candidates = make_single_day_df(
        spark,
        columns,
        near=(-1.0, 0.25),
        far=(-1.0, 4.0),
        hit=(-1.0, 0.0),
        up=(2.0, 0.0),
    )
    expected_logistic = {"near": -0.562177, "far": -0.982014, "hit": -0.5, "up": 1.0}
    assert collect_by_contract(
        scores.compute_logistic_score(candidates), "score"
    ) == pytest.approx(expected_logistic)
    assert collect_by_contract(scores.compute_ratio_score(candidates), "score") == {
        "near": -4,
        "far": -0.25,
        "hit": -math.inf,
        "up": 0,
    }


def test_ties_within_tolerance_break_by_contract_code_point_order(spark):
    candidates = make_single_day_df(
        spark, ["x"], a=(1.0,), Z=(1 + 5e-10,), B=(1 + 2e-9,), A=(None,)
    )
    assert set(
        collect_by_contract(ranking.select_lowest_with_ties(candidates, "x"), "x")
    ) == {"a", "Z"}
    assert collect_by_contract(ranking.select_lowest(candidates, "x"), "x") == {
        "Z": 1 + 5e-10
    }
    rules = {
        "low": "x",
        "high": "-x",
        "endless": "x * double('-inf')",
        "none": "double(NULL)",
    }
    selected_df = ranking.select_lowest_per_rule(candidates, rules).select(
        "hedge_rule", "contract"
    )
    assert dict(selected_df.collect()) == {"low": "Z", "high": "B", "endless": "B"}


def test_rejects_unknown_rule(spark):
    with pytest.raises(ValueError, match="unknown rule 'ratio_x'"):
        selection.rule_choices(make_single_day_df(spark, []), ["ratio_x"])


def test_holding_periods_exclude_incomplete_holdings(spark):
    rows = [(1, 0, day, contract) for day, contract in zip(weekdays(8), "AABBBCCA")]
    choices = spark.createDataFrame(
        rows, "book_id bigint, span int, trade_date date, contract string"
    )
    assert dict(
        turnover.holding_periods(choices).select("held_contract", "held_days").collect()
    ) == {"B": 3, "C": 2}


@pytest.mark.parametrize(
    "lengths, bins", [([1, 2, 3, 21], {1: 1, 2: 1, 3: 1, 20: 1}), ([4, 4], {11: 2})]
)
def test_histogram_bin_edges(spark, lengths, bins):
    holdings = spark.createDataFrame(
        [(1, 0, days) for days in lengths], "book_id bigint, span int, held_days int"
    )
    counts = dict(
        turnover.holding_histogram(holdings).select("bin", "n_holdings").collect()
    )
    assert counts == dict.fromkeys(range(1, 21), 0) | bins


@pytest.mark.parametrize("n_books", [1, 2, 300_000, 300_001])
def test_median_edge_is_exact(spark, n_books):
    results = spark.range(n_books).selectExpr(
        "id AS book_id",
        "stack(2, 'match', 0D, 'trend', double(hash(id))) AS (hedge_rule, sharpe)",
    )
    sharpe_diffs = results.where("hedge_rule = 'trend'").toArrow()["sharpe"].to_pylist()
    assert league.rule_win_rates(results).first().median_edge == statistics.median(
        sharpe_diffs
    )


def test_exposure_quantiles_are_within_rank_error(spark, awkward_dir):
    weights = (
        run_reference_query(awkward_dir, "bounded_hedge_weights")
        .to_pandas()
        .dropna(subset="duration_exposure")
    )
    exposures_by_month = (
        weights["duration_exposure"]
        .abs()
        .groupby(weights["trade_date"].map(lambda day: day.replace(day=1)))
    )
    estimates = evaluation.exposure_quantiles(spark, awkward_dir).collect()
    assert len(estimates) == len(exposures_by_month)
    for row in estimates:
        sorted_exposures = sorted(exposures_by_month.get_group(row.month_start))
        assert (row.n_rows, row.max_exposure) == pytest.approx(
            (len(sorted_exposures), sorted_exposures[-1])
        )
        for q, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            low, high = (
                sorted_exposures[math.ceil((q + error) * len(sorted_exposures)) - 1]
                for error in (-0.002, 0.002)
            )
            assert low - 1e-12 <= estimate <= high + 1e-12


def test_adaptive_basis_with_lagged_weights_matches_fixed_basis_of_held_contract(
    spark, awkward_dir
):
    tables = Tables(spark, awkward_dir).store(*PANEL_TABLES)
    join_keys = ["book_id", "trade_date", "contract"]
    lagged_df = basis.adaptive_basis(tables.held_matches, lag_weights=True).select(
        *join_keys, "spread"
    )
    assert_same_rows(
        lagged_df,
        tables.constant_basis_bps.join(lagged_df, join_keys, "left_semi").select(
            *join_keys, "spread"
        ),
    )


def test_pivot_durations_returns_one_column_per_contract(spark, awkward_dir):
    actual = turnover.pivot_durations(
        evaluation.duration_by_contract(spark, awkward_dir), book_id=5
    ).toPandas()
    matches = (
        run_reference_query(awkward_dir, "lagged_duration_match")
        .to_pandas()
        .query("book_id == 5")
    )
    assert list(actual.columns) == ["trade_date", "mod_dur", "EARLY", "LATE"]
    expected = matches.pivot(
        index=["trade_date", "mod_dur"], columns="contract", values="ctd_dur"
    )
    assert_same_rows(actual, expected.reset_index())
