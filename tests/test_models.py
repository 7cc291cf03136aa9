"""Test pairwise moments and the models built on them against NumPy reference implementations."""

import itertools

import numpy as np
import pandas as pd
import pytest

from hedgerow.operators import factors, linear, portfolios
from hedgerow.operators.correlations import correlation_matrix, covariance_matrix
from hedgerow.operators.moments import pairwise_moments
from hedgerow.operators.packed import assign_tiles, pack_series
from tests.helpers import assert_same_rows, run_reference_query
from tests.market import weekdays


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_packed_df(spark, wide_pdf: pd.DataFrame):
    rows = [
        (1, name, day, None if np.isnan(value) else value)
        for name in wide_pdf
        for day, value in zip(weekdays(len(wide_pdf)), wide_pdf[name].tolist())
    ]
    long_df = spark.createDataFrame(
        rows, "book_id bigint, series string, trade_date date, x double"
    )
    return pack_series(long_df, ["book_id", "series"], "x")


def fit_coefficients(tiled_df, target, max_tiles=1):
    rows = [
        (1, day, value, True)
        for day, value in zip(weekdays(len(target)), target.tolist())
    ]
    target_df = tiled_df.sparkSession.createDataFrame(
        rows, "book_id bigint, trade_date date, target double, train boolean"
    )
    coefficients_df = portfolios.regression_coefficients(tiled_df, target_df, max_tiles)
    return dict(coefficients_df.select("contract", "coefficient").collect())


def load_book_matrices(data_dir, table, pivot_cols, value_col):
    """Yield each book's ID and its pivoted contract data, with one row per day and one column per series."""
    joined_pdf = (
        run_reference_query(data_dir, "book_contracts")
        .to_pandas()
        .merge(run_reference_query(data_dir, table).to_pandas())
    )
    for book_id, book_pdf in joined_pdf.groupby("book_id"):
        yield book_id, book_pdf.pivot(
            index="trade_date", columns=pivot_cols, values=value_col
        ).sort_index()


@pytest.mark.parametrize("tile_size", [2, 128, None])
def test_moments_use_pairwise_complete_observations(spark, tile_size):
    rng = np.random.default_rng(1)
    wide_pdf = pd.DataFrame(rng.normal(size=(60, 6)), columns=list("abcdef")).mask(
        rng.random((60, 6)) < 0.3
    )
    wide_pdf["early"] = wide_pdf["a"].where(wide_pdf.index < 20)
    wide_pdf["late"] = wide_pdf["b"].where(wide_pdf.index >= 40)
    wide_pdf["flat_early"] = np.where(wide_pdf.index < 20, 0.1, rng.normal(size=60))
    wide_pdf["jumps"] = np.where(wide_pdf.index < 30, 0, 1e5) + rng.normal(size=60)
    wide_pdf["single"] = wide_pdf["flat_early"].where(wide_pdf.index == 5)
    wide_pdf["constant"], wide_pdf["empty"] = 0.3, np.nan
    expected = []
    for a, b in itertools.product(wide_pdf, repeat=2):
        x, y = wide_pdf[[a, b]].dropna().to_numpy().T
        covariance = np.cov(x, y)[0, 1] if len(x) > 1 else None
        expected.append(
            (
                1,
                a,
                b,
                len(x),
                covariance,
                np.corrcoef(x, y)[0, 1] if len({*x}) > 1 < len({*y}) else None,
            )
        )
    expected = pd.DataFrame(
        expected,
        columns=["book_id", "series_a", "series_b", "n_days", "covariance", "corr"],
    )

    moments_df = pairwise_moments(
        assign_tiles(make_packed_df(spark, wide_pdf), tile_size)
    )
    assert_same_rows(covariance_matrix(moments_df), expected.drop(columns="corr"))
    assert_same_rows(
        correlation_matrix(moments_df), expected.drop(columns="covariance")
    )


def test_high_dimensional_book_is_solved_with_bounded_intermediate_results(spark):
    rng = np.random.default_rng(3)
    n_days = 12
    n_series = 600
    tile_size = 30
    wide_pdf = pd.DataFrame(rng.normal(size=(n_days, n_series))).mask(
        rng.random((n_days, n_series)) < 0.3
    )
    wide_pdf = wide_pdf.rename(columns="C{} 8&32".format)
    filled_pdf = wide_pdf.fillna(0)
    target = rng.normal(size=n_days)
    tiled_df = assign_tiles(make_packed_df(spark, wide_pdf), tile_size)
    n_tiles = n_series // tile_size
    assert linear.reduce_tiles(tiled_df, n_tiles).count() <= 4 * n_days

    _, singular_values, vt = np.linalg.svd(
        filled_pdf - filled_pdf.mean(), full_matrices=False
    )
    ratios = (
        factors.variance_ratios(tiled_df, n_tiles)
        .toPandas()
        .sort_values("component")["variance_ratio"]
    )
    np.testing.assert_allclose(
        ratios,
        np.pad(singular_values**2, (0, n_series - n_days))
        / (singular_values @ singular_values),
        atol=1e-12,
    )
    loadings = dict(
        factors.factor_loadings(tiled_df, n_tiles, n_components=1)
        .select("contract", "loading")
        .collect()
    )
    pc1 = vt[0] * np.sign(max(vt[0], key=abs))
    assert loadings == pytest.approx(
        {f"C{i}": loading for i, loading in enumerate(pc1)}, abs=1e-12
    )

    coefficients = fit_coefficients(tiled_df, target, n_tiles)
    assert coefficients == pytest.approx(
        dict(zip(wide_pdf, np.linalg.lstsq(filled_pdf, target)[0])), abs=1e-12
    )
    assert portfolios.compute_risk_parity_weights(
        tiled_df, tile_size, min_days=2
    ).isEmpty()


@pytest.mark.parametrize("values", [[0.1, 0.1, 0.1], [0.7]])
def test_zero_variance_book_has_no_principal_components(spark, values):
    tiled_df = assign_tiles(
        make_packed_df(spark, pd.DataFrame({"A 8&32": values, "B 8&32": values})), None
    )
    assert factors.variance_ratios(tiled_df).isEmpty()
    assert factors.factor_loadings(tiled_df).isEmpty()


@pytest.mark.parametrize(
    "n_idle, tile_size", [(0, None), (0, 1), (4092, 4096), (4092, 400)]
)
def test_regression_is_accurate_with_badly_scaled_features(spark, n_idle, tile_size):
    rng = np.random.default_rng(4)
    wide_pdf = pd.DataFrame(rng.normal(size=(300, 5)) / 200, columns=list("abcde"))
    target = rng.normal(size=300) / 100
    wide_pdf.loc[40, "b"] = 9.0
    wide_pdf["d"] = np.where(wide_pdf.index == 299, 1e-6, np.nan)
    empty_series_df = spark.range(n_idle).selectExpr(
        "1L AS book_id", "string(id) AS series", "array() days", "array() values"
    )
    tiled_df = assign_tiles(
        make_packed_df(spark, wide_pdf).union(empty_series_df), tile_size
    )
    norms = np.linalg.norm(wide_pdf.fillna(0), axis=0)
    expected = np.linalg.lstsq(wide_pdf.fillna(0) / norms, target)[0] / norms
    actual = fit_coefficients(
        tiled_df, target, tiled_df.agg({"n_tiles": "max"}).first()[0]
    )
    assert actual == pytest.approx(
        dict(zip(wide_pdf, expected)) | dict.fromkeys(map(str, range(n_idle)), 0),
        rel=1e-9,
    )


def test_risk_parity_weights_converge_with_nearly_offsetting_positions(spark):
    rng = np.random.default_rng(2)
    returns = (
        rng.normal(size=(200, 1)) * rng.choice([-1, 1], 30)
        + rng.normal(size=(200, 30)) / 100
    )
    wide_pdf = pd.DataFrame(returns * rng.uniform(0.1, 10, 30)).add_prefix("c")
    weights_pdf = portfolios.compute_risk_parity_weights(
        assign_tiles(make_packed_df(spark, wide_pdf), None)
    ).toPandas()
    np.testing.assert_allclose(
        weights_pdf["risk_share"], np.full(30, 1 / 30), atol=1e-9
    )
