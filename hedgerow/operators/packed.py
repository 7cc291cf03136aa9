"""Helpers that pack each daily series into one row and partition the rows into tiles for the matrix routines.

A packed row is bounded by the number of days and a tile by the tile size, regardless of how many series a book has.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def pack_series(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Collect each daily series into one row, with possibly empty arrays of non-null ``values`` and their ``days``."""
    point_expr = (
        f"IF({value_col} IS NULL, NULL, struct(trade_date, {value_col} AS value))"
    )
    packed_df = df.groupBy(*keys).agg(expr(f"collect_list({point_expr}) AS points"))
    return packed_df.selectExpr(
        *keys, "points.trade_date AS days", "points.value AS values"
    )


def assign_tiles(packed: DataFrame, tile_size: int | None) -> DataFrame:
    """Hash each ``series`` of a ``book_id`` to a ``tile``, one of ``n_tiles`` buckets of about ``tile_size`` series.

    This reads ``packed`` twice, so persist it if it is expensive to compute. If every book is known to be small, pass
    ``tile_size=None`` to use one tile per book and read the input only once.
    """
    if tile_size is None:
        with_counts_df = packed.selectExpr("*", "1 AS n_tiles")
    else:
        tile_counts_df = packed.groupBy("book_id").agg(
            expr(f"int(ceil(count(*) / {tile_size})) AS n_tiles")
        )
        with_counts_df = packed.join(
            tile_counts_df.filter("n_tiles > 1"), "book_id", "left"
        ).fillna({"n_tiles": 1})
    return with_counts_df.selectExpr(
        "book_id",
        "series",
        "days",
        "values",
        "n_tiles",
        "pmod(hash(series), n_tiles) AS tile",
    )


def get_distinct_days(packed: pa.Table) -> pa.Array:
    """Return the sorted, distinct days on which any series has a value."""
    return pc.list_flatten(packed["days"]).unique().sort()


def to_matrix(packed: pa.Table, days: pa.Array, missing: float = 0.0) -> np.ndarray:
    """Build a dense matrix with one row per series and one column per entry of ``days``, ignoring other days."""
    row_idx = pc.list_parent_indices(packed["days"].combine_chunks()).to_numpy()
    col_idx = (
        pc.index_in(pc.list_flatten(packed["days"]), days)
        .fill_null(len(days))
        .to_numpy()
    )
    matrix = np.full((len(packed), len(days) + 1), missing)
    matrix[row_idx, col_idx] = pc.list_flatten(packed["values"]).to_numpy()
    return matrix[:, :-1]


def from_matrix(matrix: np.ndarray, days: pa.Array) -> dict[str, pa.Array]:
    """Convert the rows of a matrix to packed ``days`` and ``values`` columns."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(days)
    return {
        "days": pa.ListArray.from_arrays(
            offsets, days.take(np.tile(np.arange(len(days)), len(matrix)))
        ),
        "values": pa.ListArray.from_arrays(offsets, matrix.ravel()),
    }
