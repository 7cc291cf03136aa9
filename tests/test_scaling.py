"""Test query plan properties that affect scalability on a cluster."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from hedgerow.operators.combine import fan_out, repartition_by_input_size
from hedgerow.operators.selection import rule_choices
from hedgerow.plans import market_data
from hedgerow.plans.tables import LEVEL_TABLES, PANEL_TABLES, Tables
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def large_session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def tables(large_session, awkward_dir):
    return Tables(large_session, awkward_dir).store(*LEVEL_TABLES, *PANEL_TABLES)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "hedge_rule_league",
        "turnover_summary",
        "holding_histogram",
        "score_short_leg",
        "sharpe_vs_gap",
        "cumulative_trend_basis",
        "strategy_panel",
        "inverse_vol_weights",
        "trend_grid",
    ],
)
def test_plans_stay_partitioned_and_avoid_python_udfs(tables, plan_of, name):
    plan = re.sub(r"#\d+L?", "", plan_of(getattr(tables, name), "formatted"))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)
    assert set(re.findall(r"BroadcastExchange\nInput .*: (.*)", plan)) <= {
        "[_hot_key, _salts]"
    }
    assert set(re.findall(r"Input .*: (.*)\nArguments: SinglePartition", plan)) <= {
        "[count]"
    }


def test_small_books_need_no_shuffle_between_candidates_and_league(tables, plan_of):
    assert plan_of(tables.hedge_rule_league).count("Exchange") == plan_of(
        tables.candidates
    ).count("Exchange")


def test_partition_count_scales_with_input_size(tables, monkeypatch):
    n_bytes = sum(size for size, _ in tables.input_files["futures_prices"].values())
    assert (
        repartition_by_input_size(tables.price_quotes, "ticker").rdd.getNumPartitions()
        == 8
    )
    monkeypatch.setattr(
        "hedgerow.operators.combine._INPUT_BYTES_PER_PARTITION", n_bytes // 20
    )
    assert (
        repartition_by_input_size(tables.price_quotes, "ticker").rdd.getNumPartitions()
        == 20
    )


def test_key_audit_scans_once_and_aggregates_before_shuffle(
    large_session, awkward_dir, plan_of
):
    plan = plan_of(market_data.repeated_key_audit(large_session, awkward_dir))
    assert plan.count("FileScan") == 4 and "Join" not in plan
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"Exchange .*\n(.*)", plan)
    )


def test_panel_window_input_has_one_row_per_contract_and_day(
    large_session, awkward_dir, plan_of
):
    plan = plan_of(Tables(large_session, awkward_dir).futures_panel)
    window_input_plan = plan.split("REPARTITION_BY_NUM", 1)[1].split("Exchange", 1)[0]
    assert plan.count("Window [") == 1
    assert re.search(
        r"Aggregate\(key=\[trade_date#\d+, _groupingexpression#\d+\]", window_input_plan
    )


def test_trend_grid_uses_single_shuffle(tables, plan_of):
    assert plan_of(tables.trend_grid).count("Exchange") == 1


def test_quotes_are_pruned_filtered_and_aggregated_before_shuffle(
    large_session, awkward_dir, plan_of
):
    levels_df = Tables(large_session, awkward_dir).futures_levels
    formatted_plan = plan_of(levels_df, "formatted")
    assert "received_at" not in formatted_plan
    assert re.search(
        r"PushedFilters: .*EqualTo\(field_name,CONVENTIONAL_CTD_FORWARD_FRSK\)",
        formatted_plan,
    )
    scan_stage_plan = (
        plan_of(levels_df).split("partial_max", 1)[1].split("FileScan", 1)[0]
    )
    assert "Exchange" not in scan_stage_plan


def test_fan_out_spreads_skewed_join_key_across_partitions(large_session):
    book_contracts_df = large_session.range(6000).selectExpr(
        "id AS book_id", "IF(id % 3 = 0, 0, id) AS contract"
    )
    series_df = large_session.range(6000).selectExpr(
        "id AS contract", "explode(sequence(1, 20)) AS day"
    )
    joined_df = fan_out(book_contracts_df, series_df, "contract")
    assert_same_rows(joined_df, book_contracts_df.join(series_df, "contract"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4
