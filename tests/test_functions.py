"""Tests for column functions, using inputs small enough to verify by hand."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, stddev_samp

from hedgerow.functions.dates import weekdays_between
from hedgerow.functions.series import (
    daily_window,
    change,
    compounded,
    rolling,
    running_sum,
    simple_return,
)
from hedgerow.functions.statistics import (
    correlation,
    sample_std,
    sharpe_ratio,
    total_return,
)
from hedgerow.functions.tickers import index_code, ticker_root
from tests.helpers import collect_in_date_order
from tests.market import weekdays


def evaluate_on_series(spark, values, column):
    rows = [
        ("a", day, None if x is None else float(x))
        for day, x in zip(weekdays(len(values)), values)
    ]
    df = spark.createDataFrame(rows, "name string, trade_date date, x double")
    return collect_in_date_order(df.withColumn("result", column), "result")


def aggregate(spark, column, x, y=None):
    return (
        spark.createDataFrame(list(zip(x, y or x)), "x double, y double")
        .agg(column)
        .first()[0]
    )


def test_changes_and_returns(spark):
    assert evaluate_on_series(
        spark, [1, 2, 4, 8], change("x", daily_window("name"), rows=2)
    ) == [None, None, 3, 6]
    assert evaluate_on_series(
        spark, [2, 3, 0, 5], simple_return("x", daily_window("name"))
    ) == [None, 0.5, -1, None]


def test_rolling_requires_full_window(spark):
    deviations = evaluate_on_series(
        spark,
        [100, 102, 101, 105, 104],
        rolling(stddev_samp, "x", daily_window("name"), 3),
    )
    assert deviations == pytest.approx([None, None, 1, 2.081666, 2.081666])
    sums = evaluate_on_series(
        spark,
        [1, 2, None, 4, 5, 6],
        rolling(F.sum, "x", daily_window("name"), 2, lag=1),
    )
    assert sums == [None, None, 3, None, None, 9]


def test_cumulative_totals_skip_nulls(spark):
    assert evaluate_on_series(
        spark, [1, None, 2], running_sum(col("x"), daily_window("name"))
    ) == [1, None, 3]
    totals = evaluate_on_series(
        spark,
        [0.1, None, -0.5, 1, -3, -1, 5],
        compounded(col("x"), daily_window("name")),
    )
    assert totals == pytest.approx([0.1, None, -0.45, 0.1, -3.2, -1, -1])
    assert aggregate(spark, total_return("x"), [0.1, -3.0]) == pytest.approx(-3.2)


def test_sharpe_ratio_requires_nonzero_variance(spark):
    assert aggregate(
        spark, sharpe_ratio("x"), [0.01, -0.02, 0.03, 0.0]
    ) == pytest.approx(3.812933)
    assert aggregate(spark, sharpe_ratio("x"), [0.1] * 30) is None
    assert aggregate(spark, sharpe_ratio("x"), [0.1]) is None


def test_sample_std_of_equal_values_is_exactly_zero(spark):
    assert aggregate(spark, sample_std("x"), [0.1] * 30) == 0
    assert aggregate(spark, sample_std("x"), [0.1]) is None


def test_correlation_with_a_constant_is_null(spark):
    assert aggregate(
        spark, correlation("x", "y"), [1.0, 3.0, 4.0], [2.0, 5.0, 4.0]
    ) == pytest.approx(0.785714)
    assert (
        aggregate(spark, correlation("x", "y"), [0.1, 0.1, 0.1], [1.0, 2.0, 3.0])
        is None
    )


def test_weekday_count_matches_numpy(spark):
    start_dates = [date(1969, 12, 25) + timedelta(days=offset) for offset in range(21)]
    date_ranges = [
        (start, start + timedelta(days=length))
        for start in start_dates
        for length in (*range(16), 20_000)
    ]
    rows = (
        spark.createDataFrame(date_ranges, "a date, b date")
        .withColumn("n", weekdays_between("a", "b"))
        .collect()
    )
    assert [row.n for row in rows] == [np.busday_count(row.a, row.b) for row in rows]


def test_ticker_root_splits_only_on_ascii_space(spark):
    expected_roots = {
        "AB05 Fut": "AB05",
        "ab05": "ab05",
        " AB05": "",
        "AB05\u00a0Fut": "AB05\u00a0Fut",
        ".R30 A B": ".R30",
    }
    tickers = spark.createDataFrame(
        [(ticker,) for ticker in expected_roots], "ticker string"
    )
    assert dict(tickers.select("ticker", ticker_root()).collect()) == expected_roots


def test_index_code_strips_only_the_suffix(spark):
    expected_codes = {
        "IXTRUU": "IX",
        "MDMD": "MD",
        "OASXOAS": "OASX",
        "ÉMD": "É",
        "MD": "",
        "IXmd": "",
        "IXYLD": "",
    }
    roots = spark.createDataFrame(
        [(root,) for root in expected_codes], "ticker_root string"
    )
    assert dict(roots.select("ticker_root", index_code()).collect()) == expected_codes
