"""Distributed linear model fitting for books that may have more series than fit in one task.

Let X = QR be a book's series-by-day matrix, with missing values set to 0. A tree reduction of QR decompositions (TSQR)
computes R, whose size is bounded by the number of days. Principal components have the form X a, where the vector a over
days depends only on R: `reduce_tiles` computes R and `project` computes the product. The minimum-norm least-squares
weights of X are Q times those of R, so `solve_min_norm_weights` finds them without squaring the condition number.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hedgerow.operators.combine import repartition_by_input_size, union_by_name
from hedgerow.operators.packed import get_distinct_days, from_matrix, to_matrix

# A tile of this many series takes about 8 MB per year of daily data.
SERIES_PER_TILE = 4096

VECTOR_SCHEMA = (
    "book_id bigint, n_tiles int, number int, days array<date>, values array<double>"
)

_TILES_PER_MERGE = 4
_TILE_KEYS = ["book_id", "tile"]
_REDUCED_SCHEMA = "book_id bigint, tile int, n_tiles int, n_series bigint, days array<date>, values array<double>"

# Rows of R populate ``days`` and ``values``. Rows of Q populate ``q`` with their entries from column ``position`` on.
_FACTORS_SCHEMA = (
    "book_id bigint, tile int, n_tiles int, series string, position int, "
    "days array<date>, values array<double>, q array<double>"
)

Transform = Callable[[DataFrame], DataFrame]


def reduce_tiles(tiled: DataFrame, max_tiles: int = 1) -> DataFrame:
    """Reduce each book to rows with the same X'X: at most one tile of rows, or four rows per day if that is more.

    ``max_tiles`` is the largest ``n_tiles`` of any book. Each tile is replaced by the R of its QR decomposition, and
    tiles are merged by tree reduction (Demmel et al., 2012). ``n_series`` sums to the book's original series count.
    """
    df = tiled.selectExpr(*_TILE_KEYS, "n_tiles", "1L AS n_series", "days", "values")
    if max_tiles <= 1:
        return df
    multi_tile_df = df.filter("n_tiles > 1")
    while max_tiles > 1:
        reduced_df = (
            repartition_by_input_size(multi_tile_df, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
            .applyInArrow(_compute_r_factor, _REDUCED_SCHEMA)
        )
        multi_tile_df = reduced_df.withColumn(
            "tile", expr(f"int(tile div {_TILES_PER_MERGE})")
        )
        max_tiles /= _TILES_PER_MERGE
    return union_by_name(df.filter("n_tiles = 1"), multi_tile_df)


def project(tiled: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute ``weight``, the dot product of each series with each of its book's ``vectors`` (`VECTOR_SCHEMA`)."""
    tile_vectors_df = vectors.selectExpr(
        "book_id",
        "number",
        "days",
        "values",
        "explode(sequence(0, n_tiles - 1)) AS tile",
    )
    return (
        tiled.groupBy(*_TILE_KEYS)
        .cogroup(tile_vectors_df.groupBy(*_TILE_KEYS))
        .applyInArrow(
            _dot_products, "book_id bigint, series string, number int, weight double"
        )
    )


def solve_min_norm_weights(
    tiled: DataFrame, max_tiles: int, solver: Transform, keep: Transform = lambda df: df
) -> DataFrame:
    """Return ``book_id, series, weight`` for books of any size, given a ``solver`` for single-tile books.

    Each tree level is read once for the reduction and again to map the weights back, so ``keep`` should persist it.
    """
    single_tile_weights_df = solver(tiled.filter("n_tiles = 1"))
    if max_tiles <= 1:
        return single_tile_weights_df
    factors_df = keep(
        repartition_by_input_size(tiled.filter("n_tiles > 1"), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(_qr_factorise, _FACTORS_SCHEMA)
    )
    merged_df = factors_df.filter("q IS NULL").selectExpr(
        "book_id",
        "concat_ws(' ', tile, position) AS series",
        "days",
        "values",
        f"int(ceil(n_tiles / {_TILES_PER_MERGE})) AS n_tiles",
        f"int(tile div {_TILES_PER_MERGE}) AS tile",
    )
    r_weights_df = (
        solve_min_norm_weights(
            merged_df, math.ceil(max_tiles / _TILES_PER_MERGE), solver, keep
        )
        .groupBy("book_id", expr("int(split_part(series, ' ', 1)) AS tile"))
        .agg(
            expr(
                "sort_array(collect_list(struct(int(split_part(series, ' ', 2)), weight))).weight AS of_r"
            )
        )
    )
    products_expr = "zip_with(q, slice(of_r, position + 1, size(q)), (a, b) -> a * b)"
    weight_expr = (
        f"aggregate({products_expr}, 0D, (total, term) -> total + term) AS weight"
    )
    q_rows_df = factors_df.filter("q IS NOT NULL").join(r_weights_df, _TILE_KEYS)
    return union_by_name(
        single_tile_weights_df, q_rows_df.selectExpr("book_id", "series", weight_expr)
    )


def _qr_factorise(tile: pa.Table) -> pa.Table:
    """Return the rows of a tile's Q and R factors. A tile with no more series than days is used directly as R."""
    tile = tile.sort_by("series")
    days = get_distinct_days(tile)
    matrix = to_matrix(tile, days)
    # Sort rows by descending norm so that Householder QR preserves the relative accuracy of small-norm rows.
    order = np.argsort(-np.linalg.norm(matrix, axis=1), kind="stable")
    if len(tile) <= len(days):
        q, r, positions = np.ones((len(tile), 1)), matrix[order], np.arange(len(tile))
    else:
        q, r = (
            np.linalg.qr(matrix[order])
            if len(days)
            else (np.zeros((len(tile), 1)), matrix[:1])
        )
        positions = np.zeros(len(tile))

    def build_factor_table(positions: np.ndarray, **columns: pa.Array) -> pa.Table:
        key_columns = {
            name: tile[name].take(order[: len(positions)])
            for name in (*_TILE_KEYS, "n_tiles", "series")
        }
        return pa.table(
            {**key_columns, "position": positions.astype(np.int32), **columns}
        )

    factor_tables = [
        build_factor_table(np.arange(len(r)), **from_matrix(r, days)),
        build_factor_table(positions, q=pa.array(list(q))),
    ]
    return pa.concat_tables(factor_tables, promote_options="default")


def _compute_r_factor(tile: pa.Table) -> pa.Table:
    days = get_distinct_days(tile)
    matrix = to_matrix(tile, days)
    if len(tile) > len(days):
        matrix = np.linalg.qr(matrix, mode="r") if len(days) else matrix[:1]
    n_series = np.zeros(len(matrix), dtype=np.int64)
    n_series[0] = tile["n_series"].to_numpy().sum()
    key_columns = {name: tile[name][: len(matrix)] for name in (*_TILE_KEYS, "n_tiles")}
    return pa.table({**key_columns, "n_series": n_series, **from_matrix(matrix, days)})


def _dot_products(tile: pa.Table, vectors: pa.Table) -> pa.Table:
    days = get_distinct_days(vectors)
    weights = to_matrix(tile, days) @ to_matrix(vectors, days).T
    series_idx, vector_idx = np.indices(weights.shape).reshape(2, -1)
    return pa.table(
        {
            "book_id": tile["book_id"].take(series_idx),
            "series": tile["series"].take(series_idx),
            "number": vectors["number"].take(vector_idx),
            "weight": weights.ravel(),
        }
    )
