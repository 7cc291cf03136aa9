"""Exact radius search over 64-bit fingerprints using vantage-point trees.

Each node splits fingerprints by their Hamming distance to a vantage point. By the triangle inequality, a fingerprint can
have neighbours across a boundary only if it lies within the search radius of it. The top levels of a tree are built from
a sample, and their leaves are the shards. Each fingerprint has one primary shard (marked ``at_home``) and is replicated
to shards whose boundaries it overlaps. Each shard is one Spark group, within which the tree is split further.

Distances between random fingerprints concentrate around 32, so at radius 3 over half of them would overlap each
boundary. To reduce replication, one tree is built for each 32-bit half. A pair within the radius is within half the
radius on at least one half, and at that smaller radius only about a quarter of the fingerprints overlap.
"""

import math
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hedgerow.llm.components import local_components
from hedgerow.llm.expressions import uniform

_ALL_BITS = np.uint64(0xFFFFFFFF_FFFFFFFF)
_HALF_MASKS = (np.uint64(0x00000000_FFFFFFFF), np.uint64(0xFFFFFFFF_00000000))

# Tuning parameters. They affect tree balance and search speed, but never the result.
_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE = 1 << 21
_MIN_SHARD_SIZE = 256
_VANTAGE_TRIALS = 4
_TRIAL_POINTS = 256
_LEAF_COMPARISONS = 1 << 17
_BATCHES_PER_DESCENT = 32

LinkBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class _Split(NamedTuple):
    """A split by Hamming distance to ``vantage``, measured on the ``mask`` bits.

    Points within ``limit`` are inside. ``reach`` is the search radius on those bits.
    """

    vantage: np.uint64
    mask: np.uint64
    limit: int
    reach: int

    def margins(self, points: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count((points ^ self.vantage) & self.mask).astype(np.int16)
            - self.limit
        )

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the points inside and outside the boundary."""
        inside = self.margins(points) <= 0
        return inside, ~inside

    def reached(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the points that may have a neighbour inside and outside the boundary, respectively."""
        margins = self.margins(points)
        return margins <= self.reach, margins > -self.reach


class _Node(NamedTuple):
    """A routing tree node: a split and its inner and outer branches, each either a node or a shard ID."""

    split: _Split
    branches: tuple


def find_close_pairs(
    fingerprints: DataFrame, radius: int = 3, shard_size: int = 250_000
) -> DataFrame:
    """Return all unique pairs ``a < b`` of the distinct ``fingerprint`` values within Hamming distance ``radius``."""

    def to_ordered_pairs(points: np.ndarray, links: LinkBatches) -> LinkBatches:
        for left, right in links:
            yield np.minimum(points[left], points[right]), np.maximum(
                points[left], points[right]
            )

    return _search_shards(fingerprints, radius, shard_size, to_ordered_pairs).distinct()


def find_spanning_links(
    fingerprints: DataFrame, radius: int = 3, shard_size: int = 250_000
) -> DataFrame:
    """Return links ``a, b`` that form the same connected components as `find_close_pairs`.

    At most one link is emitted per fingerprint per shard.
    """

    def link_to_roots(points: np.ndarray, links: LinkBatches) -> LinkBatches:
        roots = points[local_components(len(points), links)]
        yield points[points != roots], roots[points != roots]

    return _search_shards(fingerprints, radius, shard_size, link_to_roots)


def _search_shards(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int,
    emit_links: Callable[[np.ndarray, LinkBatches], LinkBatches],
) -> DataFrame:
    if not 0 <= radius <= 64 or shard_size < 1:
        raise ValueError(
            "the radius must lie between 0 and 64 bits, and the shard size must be positive"
        )
    points_df = fingerprints.select("fingerprint")
    sc = fingerprints.sparkSession.sparkContext
    n_points = points_df.count()
    n_shards = max(
        math.ceil(n_points / shard_size),
        min(sc.defaultParallelism, n_points // _MIN_SHARD_SIZE),
        1,
    )
    fraction = min((n_shards - 1) * _SAMPLE_PER_SHARD, _MAX_SAMPLE) / max(n_points, 1)
    sample = _to_uint64(
        points_df.filter(uniform(col("fingerprint")) < fraction).toArrow()[
            "fingerprint"
        ]
    )
    trees = [
        _build_routing_tree(sample, half_mask, radius, range(n_shards))
        for half_mask in _HALF_MASKS
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_DESCENT)):
            points = _to_uint64(pa.Table.from_batches(chunk)["fingerprint"])
            for tree_id, root in enumerate(trees):
                shards, shard_points, is_primary = zip(
                    *_route_to_shards(root, points, np.ones(len(points), bool))
                )
                shard_ids = np.repeat(shards, [len(group) for group in shard_points])
                columns = [
                    np.full(len(shard_ids), tree_id),
                    shard_ids,
                    np.concatenate(shard_points).view(np.int64),
                ]
                yield pa.record_batch(
                    [*columns, np.concatenate(is_primary)],
                    ["tree", "shard", "fingerprint", "at_home"],
                )

    def search_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(
            batch.select(["fingerprint", "at_home"]) for batch in batches
        )
        points = _to_uint64(shard["fingerprint"])
        links = _find_shard_links(
            points, shard["at_home"].to_numpy(), _HALF_MASKS[key[0].as_py()], radius
        )
        for a, b in emit_links(points.view(np.int64), links):
            yield pa.record_batch({"a": a, "b": b})

    sharded_df = points_df.mapInArrow(
        assign_shards, "tree long, shard long, fingerprint long, at_home boolean"
    )
    return sharded_df.groupBy("tree", "shard").applyInArrow(
        search_shard, "a long, b long"
    )


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _find_best_split(points: np.ndarray, half_mask: np.uint64, radius: int) -> _Split:
    """Try a few vantage points and return the split that minimizes comparisons. Requires at least two distinct points.

    The full 64-bit distance is tried as well as the masked one, because it also separates near duplicates that are
    identical on this half.
    """
    rng = np.random.default_rng(len(points))
    sample = rng.choice(points, min(len(points), _TRIAL_POINTS), replace=False)
    limits, candidates = np.arange(65), []
    for vantage in sample[:_VANTAGE_TRIALS]:
        for mask, reach in ((half_mask, radius // 2), (_ALL_BITS, radius)):
            distances = np.sort(np.bitwise_count((sample ^ vantage) & mask))
            n_inside, n_inner_queries, n_inner_only = (
                distances.searchsorted(limits + offset, "right")
                for offset in (0, reach, -reach)
            )
            n_comparisons = n_inside * n_inner_queries + (len(sample) - n_inside) * (
                len(sample) - n_inner_only
            )
            imbalance = np.abs(2 * n_inside - len(sample)) / len(sample)
            cost = np.where(imbalance < 1, n_comparisons + imbalance, np.inf)
            candidates.append(
                (cost.min(), _Split(vantage, mask, int(cost.argmin()), reach))
            )
    return min(candidates)[1]


def _build_routing_tree(
    sample: np.ndarray, half_mask: np.uint64, radius: int, shards: range
) -> _Node | int:
    """Build the top levels of a tree, allocating shards to each branch in proportion to its share of the sample."""
    if len(shards) == 1 or len(sample) < 2:
        return shards[0]
    split = _find_best_split(sample, half_mask, radius)
    inside, outside = split.sides(sample)
    n_inner = min(max(round(inside.mean() * len(shards)), 1), len(shards) - 1)
    inner = _build_routing_tree(sample[inside], half_mask, radius, shards[:n_inner])
    outer = _build_routing_tree(sample[outside], half_mask, radius, shards[n_inner:])
    return _Node(split, (inner, outer))


def _route_to_shards(
    node: _Node | int, points: np.ndarray, is_primary: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the ID, points and primary-point mask of each shard that the points are routed to."""
    if isinstance(node, int):
        yield node, points, is_primary
        return
    (inside, outside), (to_inner, to_outer) = node.split.sides(
        points
    ), node.split.reached(points)
    # A pair separated by this split only needs comparing once, so primary points are replicated inward but not outward.
    to_outer &= outside | ~is_primary
    for branch, route_mask, side_mask in zip(
        node.branches, (to_inner, to_outer), (inside, outside)
    ):
        if route_mask.any():
            yield from _route_to_shards(
                branch, points[route_mask], (is_primary & side_mask)[route_mask]
            )


def _find_shard_links(
    points: np.ndarray, is_primary: np.ndarray, half_mask: np.uint64, radius: int
) -> LinkBatches:
    """Yield the indices of a shard's close pairs in batches, bulk-querying all points against a tree of the primary points."""
    stack = [(np.flatnonzero(is_primary), np.arange(len(points)))]
    while stack:
        primary_idx, query_idx = stack.pop()
        if (
            len(primary_idx) > 1
            and len(primary_idx) * len(query_idx) > _LEAF_COMPARISONS
        ):
            split = _find_best_split(points[primary_idx], half_mask, radius)
            for side_mask, query_mask in zip(
                split.sides(points[primary_idx]), split.reached(points[query_idx])
            ):
                stack.append((primary_idx[side_mask], query_idx[query_mask]))
            continue
        rows, columns = np.nonzero(
            np.bitwise_count(points[primary_idx, None] ^ points[query_idx]) <= radius
        )
        left = primary_idx[rows]
        right = query_idx[columns]
        dedup_mask = (left < right) | ~is_primary[right]
        if dedup_mask.any():
            yield left[dedup_mask], right[dedup_mask]
