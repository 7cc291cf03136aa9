"""Tests comparing exponentially weighted statistics with pandas on series that span many blocks."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from hedgerow.operators.exponential import (
    smoothing_factor,
    with_forward_filled_means,
    with_exponential_means,
    with_normalised_mean,
)
from tests.helpers import assert_same_rows, collect_in_date_order
from tests.market import weekdays

SPANS = (2, 5, 32, 256)


def make_series_df(spark, **values_by_name):
    rows = [
        (name, day, None if value is None or np.isnan(value) else float(value))
        for name, values in values_by_name.items()
        for day, value in zip(weekdays(len(values)), values)
    ]
    return spark.createDataFrame(rows[::-1], "name string, trade_date date, x double")


def random_walk(seed, length):
    return 100 + np.random.default_rng(seed).normal(size=length).cumsum()


def group_by_name(df):
    return df.toPandas().sort_values("trade_date").groupby("name")


def test_statistics_match_hand_computed_values(spark):
    df = make_series_df(spark, a=[100, 102, 101, 105, 104])
    stats = with_exponential_means(df, ["name"], "x", [3], deviation_spans=[3])
    assert collect_in_date_order(stats, "mean_3") == pytest.approx(
        [100, 101, 101, 103, 103.5]
    )
    assert collect_in_date_order(stats, "deviation_3") == pytest.approx(
        [None, 1.414214, 0.894427, 2.544836, 1.891156]
    )
    normalised = with_normalised_mean(df, ["name"], "x", 3)
    assert collect_in_date_order(normalised, "mean_3") == pytest.approx(
        [100, 101.333333, 101.142857, 103.2, 103.612903]
    )


def test_means_and_deviations_match_pandas(spark):
    df = make_series_df(
        spark, long=random_walk(1, 6000), short=random_walk(2, 251), single=[7.0]
    )
    for _, actual in group_by_name(
        with_exponential_means(df, ["name"], "x", SPANS, deviation_spans=SPANS)
    ):
        for span in SPANS:
            expected = actual["x"].ewm(span=span, adjust=False)
            np.testing.assert_allclose(
                actual[f"mean_{span}"], expected.mean(), rtol=1e-12
            )
            np.testing.assert_allclose(
                actual[f"deviation_{span}"], expected.std(), rtol=1e-10
            )


def test_normalised_mean_matches_pandas(spark):
    for _, actual in group_by_name(
        with_normalised_mean(
            make_series_df(spark, a=random_walk(3, 3000)), ["name"], "x", 4
        )
    ):
        np.testing.assert_allclose(
            actual["mean_4"], actual["x"].ewm(span=4).mean(), rtol=1e-12
        )


def test_constant_prefix_has_exactly_zero_excess_and_deviation(spark):
    df = make_series_df(spark, a=[100.1] * 700 + [101.0])
    stats = with_exponential_means(df, ["name"], "x", [2], deviation_spans=[100])
    assert (
        set(collect_in_date_order(stats, "excess_2")[:-1])
        == set(collect_in_date_order(stats, "deviation_100")[1:-1])
        == {0.0}
    )


def test_deviation_is_accurate_with_outlier_and_stale_prices(spark):
    prices = np.concatenate([[1000.0], random_walk(8, 400), np.full(600, 93.0)])
    stats = with_exponential_means(
        make_series_df(spark, a=prices), ["name"], "x", [], deviation_spans=[7]
    )
    alpha = Fraction(1, 4)
    mean = Fraction(prices[0])
    biased_variance = 0
    sum_squared_weights = 1
    expected = []
    for price in map(Fraction, prices[1:]):
        biased_variance = (1 - alpha) * (biased_variance + alpha * (price - mean) ** 2)
        mean = mean + alpha * (price - mean)
        sum_squared_weights = (1 - alpha) ** 2 * sum_squared_weights + alpha**2
        expected.append(float(biased_variance / (1 - sum_squared_weights)) ** 0.5)
    np.testing.assert_allclose(
        collect_in_date_order(stats, "deviation_7")[1:], expected, rtol=1e-10
    )


def test_deviation_has_no_lookahead(spark):
    prices = random_walk(4, 900)
    stats = with_exponential_means(
        make_series_df(spark, whole=prices, start=prices[:600]), ["name"], "x", [2], [8]
    )
    full, prefix = (
        collect_in_date_order(stats.where(f"name = '{name}'"), "deviation_8")
        for name in ("whole", "start")
    )
    assert full[:600] == prefix


def test_forward_filled_mean_decays_weights_across_gap(spark):
    means = with_forward_filled_means(
        make_series_df(spark, a=[None, 10, None, 20, None]), ["name"], "x", [4]
    )
    assert collect_in_date_order(means, "mean_4") == pytest.approx(
        [None, 10, 10, 15.263158, 15.263158]
    )


def test_forward_filled_means_match_pandas_with_long_gaps_and_extreme_values(spark):
    with_gaps = random_walk(5, 6000)
    with_gaps[np.random.default_rng(6).random(6000) < 0.2] = np.nan
    with_gaps[:300] = with_gaps[1000:4000] = np.nan
    with_outlier = np.append(-1e30, random_walk(7, 2000))
    df = make_series_df(spark, holes=with_gaps, spike=with_outlier, empty=[None] * 3)
    for _, actual in group_by_name(with_forward_filled_means(df, ["name"], "x", SPANS)):
        for span in SPANS:
            expected = actual["x"].ewm(span=span, adjust=False).mean()
            np.testing.assert_allclose(actual[f"mean_{span}"], expected, rtol=1e-10)


def test_rejects_span_below_one():
    with pytest.raises(ValueError, match="at least 1"):
        smoothing_factor(0)


def test_span_one_applies_no_smoothing(spark):
    sparse_df = make_series_df(spark, a=[None, 3, None, 5])
    dense_df = make_series_df(spark, a=[3, 7, 5])
    assert collect_in_date_order(
        with_forward_filled_means(sparse_df, ["name"], "x", [1]), "mean_1"
    ) == [None, 3, 3, 5]
    assert collect_in_date_order(
        with_normalised_mean(dense_df, ["name"], "x", 1), "mean_1"
    ) == [3, 7, 5]
    stats = with_exponential_means(dense_df, ["name"], "x", [1, 3], deviation_spans=[1])
    assert (
        collect_in_date_order(stats, "mean_1") == [3, 7, 5]
        and collect_in_date_order(stats, "deviation_1") == [None] * 3
    )


def test_deviation_matches_pandas_after_extreme_first_price(spark):
    prices = pd.Series([1e9, *random_walk(1, 1500)])
    stats = with_exponential_means(
        make_series_df(spark, a=prices), ["name"], "x", [], deviation_spans=[32]
    )
    expected = prices.ewm(span=32, adjust=False).std()
    np.testing.assert_allclose(
        collect_in_date_order(stats, "deviation_32")[1:], expected[1:], rtol=1e-11
    )


def test_resuming_from_saved_state_matches_full_run(spark):
    full_df = with_exponential_means(
        make_series_df(spark, a=random_walk(2, 900)), ["name"], "x", SPANS, SPANS
    )
    day = f"DATE '{weekdays(900)[40]}'"
    tail_df = full_df.where(f"trade_date >= {day}")
    seeded_df = tail_df.selectExpr(
        "name", "trade_date", "x", f"IF(trade_date = {day}, memory, NULL) AS seed"
    )
    resumed_df = with_exponential_means(
        seeded_df, ["name"], "x", SPANS, SPANS, seed="seed"
    )
    assert_same_rows(
        resumed_df.drop("seed", "memory"), tail_df.drop("memory"), tolerance=1e-12
    )
