"""Pairwise second moments of a book's series, computed over each pair's common days.

A self-join on book and day would shuffle one row per pair of series and day. Instead, each series is packed
into one row and the moments are computed as a block matrix product: a book's series are partitioned into
tiles, and each task multiplies two tiles. Task size is bounded by the tile size and the number of days,
regardless of how many series the book has.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hedgerow.operators.combine import repartition_by_input_size
from hedgerow.operators.packed import get_distinct_days, to_matrix

SERIES_PER_TILE = 128

_SCHEMA = (
    "book_id bigint, series_a string, series_b string, "
    "n_days bigint, squares_a double, squares_b double, products double"
)

# Recompute a sum of squares from the original values if cancellation reduces it to this fraction of the raw sum.
_CANCELLATION_THRESHOLD = 1e-4


def pairwise_moments(
    tiled: DataFrame, prefixes: tuple[str, str] = ("", "")
) -> DataFrame:
    """Return one row per book and ordered pair of `assign_tiles` series whose names start with the two ``prefixes``.

    Over the pair's ``n_days`` common days, ``squares_a`` and ``squares_b`` are the sums of squared deviations from
    the means of those days, and ``products`` is the sum of products of deviations. A series that is constant on those
    days has squares and products of exactly 0. All values are 0 if the pair has no common days.
    """
    paired_df = tiled.selectExpr(
        "*", "explode(sequence(0, n_tiles - 1)) AS partner"
    ).selectExpr(
        "*", "least(tile, partner) AS low_tile", "greatest(tile, partner) AS high_tile"
    )
    # Repartition explicitly, or Spark would reuse any partitioning by book and process a whole book in one task.
    block_keys = ["book_id", "low_tile", "high_tile"]
    block_groups = repartition_by_input_size(paired_df, *block_keys).groupBy(
        *block_keys
    )
    return block_groups.applyInArrow(
        lambda key, block: _block_moments(key, block, prefixes), _SCHEMA
    )


def _block_moments(
    key: tuple[pa.Scalar, ...], block: pa.Table, prefixes: tuple[str, str]
) -> pa.Table:
    book_id, low_tile, high_tile = (part.as_py() for part in key)
    block = block.sort_by("series")
    values = to_matrix(block, get_distinct_days(block), missing=np.nan)
    tiles = block["tile"].to_numpy()
    is_a, is_b = (
        pc.starts_with(block["series"], prefix).to_numpy() for prefix in prefixes
    )

    def compute_tile_pair_moments(tile_a: int, tile_b: int) -> pa.Table:
        idx_a = np.flatnonzero(is_a & (tiles == tile_a))
        idx_b = np.flatnonzero(is_b & (tiles == tile_b))
        counts, squares_a, squares_b, products = map(
            np.ravel, _pairwise_complete_moments(values[idx_a], values[idx_b])
        )
        return pa.table(
            {
                "book_id": np.full(len(counts), book_id, dtype=np.int64),
                "series_a": block["series"].take(np.repeat(idx_a, len(idx_b))),
                "series_b": block["series"].take(np.tile(idx_b, len(idx_a))),
                "n_days": counts.astype(np.int64),
                "squares_a": squares_a,
                "squares_b": squares_b,
                "products": products,
            }
        )

    return pa.concat_tables(
        compute_tile_pair_moments(*pair)
        for pair in {(low_tile, high_tile), (high_tile, low_tile)}
    )


def _pairwise_complete_moments(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return counts, each side's sums of squares, and cross products. Entry [a, b] uses the common days of a and b."""
    (mask_a, centred_a), (mask_b, centred_b) = _mask_and_center(left), _mask_and_center(
        right
    )
    counts = mask_a @ mask_b.T
    means_a = centred_a @ mask_b.T / np.maximum(counts, 1)
    means_b = mask_a @ centred_b.T / np.maximum(counts, 1)
    raw_a = centred_a**2 @ mask_b.T
    raw_b = mask_a @ centred_b.T**2
    squares_a = raw_a - counts * means_a**2
    squares_b = raw_b - counts * means_b**2
    products = centred_a @ centred_b.T - counts * (means_a * means_b)

    needs_recompute = (counts > 0) & (
        (squares_a <= _CANCELLATION_THRESHOLD * raw_a)
        | (squares_b <= _CANCELLATION_THRESHOLD * raw_b)
    )
    for a, b in zip(*np.nonzero(needs_recompute)):
        pair = np.stack([left[a], right[b]])[:, mask_a[a] * mask_b[b] > 0]
        shifted = pair - pair[:, :1]
        x, y = shifted - shifted.mean(axis=1, keepdims=True)
        squares_a[a, b], squares_b[a, b], products[a, b] = x @ x, y @ y, x @ y
    return counts, squares_a, squares_b, products


def _mask_and_center(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 0/1 validity mask and the mean-centred series. Both are 0 where a value is missing."""
    is_valid = ~np.isnan(values)
    means = np.nansum(values, axis=1, keepdims=True) / np.maximum(
        is_valid.sum(axis=1, keepdims=True), 1
    )
    return is_valid.astype(float), np.where(is_valid, values - means, 0.0)
