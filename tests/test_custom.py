"""Tests for applying a user-defined function to each series."""

import itertools

import numpy as np
import pandas as pd

from hedgerow.operators.custom import apply_per_series
from hedgerow.plans import trends
from hedgerow.settings import DEFAULTS
from tests.helpers import assert_same_rows, run_reference_query
from tests.market import weekdays


def test_function_receives_sorted_copy_per_parameter_set(spark):
    days = weekdays(3)
    rows = [
        ("a", days[2], 9.0),
        ("a", days[0], 1.0),
        ("a", days[1], 4.0),
        ("b", days[0], 1.0),
        (None, days[0], None),
    ]

    def find_price_jumps(history, above):
        history["px"] = history["px"].diff()
        return history.loc[history["px"] > above, ["px"]]

    prices = spark.createDataFrame(rows, "contract string, trade_date date, px double")
    parameter_sets = [{"above": 0}, {"above": 4}, {"above": 99}]
    actual = apply_per_series(
        prices,
        ["contract"],
        find_price_jumps,
        "contract string, above int, px double",
        parameter_sets,
    )
    assert sorted(actual.collect()) == [("a", 0, 3.0), ("a", 0, 5.0), ("a", 4, 5.0)]


def test_episodes_match_iterative_reference(spark, awkward_dir):
    panel = (
        run_reference_query(awkward_dir, "futures_panel")
        .to_pandas()
        .sort_values("trade_date")
    )
    expected = []
    for (contract, history), (short_window, long_window) in itertools.product(
        panel.groupby("contract"), DEFAULTS.all_pairs
    ):
        daily_positions = []
        fast_ema = history["px"].iloc[0]
        slow_ema = history["px"].iloc[0]
        for row in history.itertuples():
            daily_positions.append(
                (int(np.sign(fast_ema - slow_ema)), row.trade_date, row.px_bps)
            )
            fast_ema = fast_ema + 2 / (short_window + 1) * (row.px - fast_ema)
            slow_ema = slow_ema + 2 / (long_window + 1) * (row.px - slow_ema)
        for position, episode in itertools.groupby(
            daily_positions, key=lambda row: row[0]
        ):
            _, dates, changes_bps = zip(*episode)
            if position:
                profit = position * sum(changes_bps)
                expected.append(
                    (
                        contract,
                        short_window,
                        long_window,
                        dates[0],
                        dates[-1],
                        position,
                        len(dates),
                        profit,
                    )
                )
    episodes = trends.custom_series_function(spark, awkward_dir)
    assert_same_rows(episodes, pd.DataFrame(expected, columns=episodes.columns))
