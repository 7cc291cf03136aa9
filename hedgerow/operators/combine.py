"""Helpers for combining DataFrames: unions, repartitioning and skew-aware fan-out joins."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hedgerow.session import get_shuffle_partitions

_INPUT_BYTES_PER_PARTITION = 128 << 20

# A key is hot if it has more than this many listings and accounts for at least 1 / _MAX_HOT_KEYS of all listings.
_MAX_UNSALTED_FAN_OUT = 8
_MAX_HOT_KEYS = 100_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_by_input_size(df: DataFrame, *keys: str, n_tasks: int = 1) -> DataFrame:
    """Repartition ``df`` by ``keys``, deriving the partition count from the size of its source files.

    The count is at least the session's configured shuffle partitions, or its core count if unset. Adaptive execution
    would coalesce partitions by byte size, leaving too few tasks for steps that explode rows or are compute-heavy.

    The count is also at least ``n_tasks``, rounded up to a multiple of the session's count as `fan_out` expects.
    """
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    min_partitions = shuffle_partitions * max(
        1, math.ceil(n_tasks / shuffle_partitions)
    )
    return df.repartition(
        max(min_partitions, _largest_input_bytes(df) // _INPUT_BYTES_PER_PARTITION),
        *keys,
    )


def _largest_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest source table of ``df``. Spark's estimates after a join are unreliable."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return max((scan.relation().sizeInBytes() for scan in scans), default=0)


def fan_out(
    listings: DataFrame,
    series: DataFrame,
    join_key: str,
    pack: Callable[..., DataFrame] | None = None,
    bound_for: str | None = None,
) -> DataFrame:
    """Inner join on ``join_key``, replicating a daily series for each matching row of ``listings``.

    One contract may be listed by a large share of all books. Adaptive execution cannot detect that skew, because
    both inputs are small for that key and only the join output is large. A key with n listings is therefore salted
    into about sqrt(n) buckets, which keeps both the replicated input and each bucket's output near sqrt(n) series.

    ``pack(rows, *keys)`` optionally aggregates each series, grouped by ``keys``, before replication, with no extra
    shuffle. If the result will go through `repartition_by_input_size` on the column ``bound_for``, copies with the
    same target partition are produced in the same salt bucket.
    """
    n_listings = listings.selectExpr("count(*)").scalar()
    # Safe to broadcast: by definition there are at most _MAX_HOT_KEYS rows, each holding two numbers.
    hot_keys = broadcast(
        listings.groupBy(expr(f"xxhash64({join_key}) AS _hot_key"))
        .count()
        .filter(
            expr(f"count > {_MAX_UNSALTED_FAN_OUT}")
            & (expr(f"count * {_MAX_HOT_KEYS}") >= n_listings)
        )
        .selectExpr(
            "_hot_key", f"int(ceil(sqrt(count / {_MAX_UNSALTED_FAN_OUT}))) AS _salts"
        )
    )
    is_hot = expr(f"xxhash64({join_key}) = _hot_key")

    def salt_and_repartition(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt = df.join(hot_keys, is_hot, "left").selectExpr(
            *df.columns, f"{salt_sql} AS _salt"
        )
        return repartition_by_input_size(with_salt, join_key, "_salt")

    hash_sql = f"hash({', '.join(listings.columns)})"
    if bound_for:
        hash_sql = (
            f"pmod(hash({bound_for}), {get_shuffle_partitions(listings.sparkSession)})"
        )
    listing_salt_sql = f"pmod({hash_sql}, coalesce(_salts, 1))"
    all_salts_sql = "explode(sequence(0, coalesce(_salts, 1) - 1))"
    salted_keys = [join_key, "_salt"]
    salted_series = salt_and_repartition(series, all_salts_sql)
    return (
        salt_and_repartition(listings, listing_salt_sql)
        .join(pack(salted_series, *salted_keys) if pack else salted_series, salted_keys)
        .drop("_salt")
    )


def fan_out_to_books(book_contracts: DataFrame, contract_rows: DataFrame) -> DataFrame:
    """Replicate each contract's rows for every book that lists it, adding ``book_id`` and ``index_code``."""
    return fan_out(book_contracts, contract_rows, "contract")
