"""Principal component analysis of each book's trend signals, zero-filled on missing days and centred but not scaled.

``tiled`` is the output of `assign_tiles`, and ``most_tiles`` is the maximum number of tiles in any book.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hedgerow.operators.linear import VECTOR_SCHEMA, reduce_tiles, project
from hedgerow.operators.packed import get_distinct_days, from_matrix, to_matrix

_MIN_VARIANCE_RATIO = 1e-9


def variance_ratios(tiled: DataFrame, most_tiles: int = 1) -> DataFrame:
    """Return each component's explained variance ratio per book, largest first. Zero-variance books are omitted.

    There is one component per series; components beyond the number of days have a ratio of 0.
    """
    return (
        reduce_tiles(tiled, most_tiles)
        .groupBy("book_id")
        .applyInArrow(
            _compute_variance_ratios, "book_id bigint, n int, ratios array<double>"
        )
        .filter("ratios IS NOT NULL")
        .selectExpr("*", "explode(sequence(1, n)) AS component")
        .selectExpr(
            "book_id",
            "component",
            "coalesce(try_element_at(ratios, component), 0D) AS variance_ratio",
        )
    )


def factor_loadings(
    tiled: DataFrame, most_tiles: int = 1, n_components: int = 3
) -> DataFrame:
    """Return the loading of each contract and span pair on the leading components with non-negligible variance.

    A component's loadings form a unit vector whose entry of largest magnitude is positive.
    """
    book_groups = reduce_tiles(tiled, most_tiles).groupBy("book_id")
    factors_df = book_groups.applyInArrow(
        lambda book: _compute_leading_factors(book, n_components), VECTOR_SCHEMA
    )
    sign_expr = "signum(max_by(weight, struct(abs(weight), series)) OVER (PARTITION BY book_id, number))"
    return project(tiled, factors_df).selectExpr(
        "book_id",
        "number AS component",
        "split_part(series, ' ', 1) AS contract",
        "int(split_part(split_part(series, ' ', 2), '&', 1)) AS short_window",
        f"weight * {sign_expr} AS loading",
    )


def _centre_series(book: pa.Table, days: pa.Array) -> np.ndarray:
    """Mean-centre each series, subtracting its first value beforehand so that a constant series is exactly 0."""
    matrix = to_matrix(book, days)
    shifted = matrix - matrix[:, :1]
    return shifted - shifted.mean(axis=1, keepdims=True)


def _compute_variance_ratios(book: pa.Table) -> pa.Table:
    variances = (
        np.linalg.svd(_centre_series(book, get_distinct_days(book)).T, compute_uv=False)
        ** 2
    )
    return pa.table(
        {
            "book_id": book["book_id"][:1],
            "n": pa.array([book["n_series"].to_numpy().sum()], pa.int32()),
            "ratios": pa.array(
                [variances / variances.sum() if variances.any() else None],
                pa.list_(pa.float64()),
            ),
        }
    )


def _compute_leading_factors(book: pa.Table, n_components: int) -> pa.Table:
    """Return each leading factor's daily values, scaled so that their dot product with a series is its loading."""
    days = get_distinct_days(book)
    factors, singular_values, _ = np.linalg.svd(
        _centre_series(book, days).T, full_matrices=False
    )
    n_factors = np.count_nonzero(
        singular_values[:n_components] ** 2
        > _MIN_VARIANCE_RATIO * (singular_values @ singular_values)
    )
    return pa.table(
        {
            "book_id": book["book_id"][:n_factors],
            "n_tiles": book["n_tiles"][:n_factors],
            "number": np.arange(1, n_factors + 1, dtype=np.int32),
            **from_matrix(
                (factors[:, :n_factors] / singular_values[:n_factors]).T, days
            ),
        }
    )
