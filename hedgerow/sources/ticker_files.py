"""A price archive hash-partitioned by ticker root, so selected contracts can be loaded without a full scan.

Partition directories use a hash of the root rather than the root itself. Roots may differ only in case, be
too long for a path or contain invalid characters, and there may be millions of them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from hedgerow.functions.tickers import ticker_root
from hedgerow.sources.folders import Folder
from hedgerow.sources.inputs import get_declared_schema

_GROUP_COUNT_FILE = "_root_groups"

_BYTES_PER_GROUP = 64 << 20
_MIN_GROUPS = 8

# Up to this many roots are pushed down as an IN filter, so the scan also skips other roots' pages within a file.
_MOST_NAMED_ROOTS = 1000


def compute_group_count(n_bytes: int) -> int:
    """Return a group count that scales with archive size, keeping the cost of loading one root constant."""
    return n_bytes // _BYTES_PER_GROUP + _MIN_GROUPS


def write_ticker_files(prices: DataFrame, path: str, n_groups: int) -> None:
    """Write raw prices unchanged to the new directory ``path``, skipping rows without a ticker root.

    All rows for a root go to one of ``n_groups`` partitions and are contiguous within each file. A partition
    that is too large for one task is split across several files.
    """
    (
        prices.withColumn("contract", ticker_root())
        .filter("contract <> ''")
        .withColumn("root_group", _hash_root_to_group(n_groups))
        .hint("rebalance", "root_group")
        .sortWithinPartitions("root_group", "contract")
        .write.partitionBy("root_group")
        .parquet(path)
    )
    Folder(prices.sparkSession, path).write_text(_GROUP_COUNT_FILE, str(n_groups))


def read_ticker_files(
    spark: SparkSession, path: str, contracts: DataFrame
) -> DataFrame:
    """Read raw prices for the roots in ``contracts.contract``, scanning only their partitions."""
    n_groups = Folder(spark, path).read_text(_GROUP_COUNT_FILE)
    if n_groups is None:
        raise FileNotFoundError(f"no finished price archive in {path}")
    group_ids = contracts.agg(collect_set(_hash_root_to_group(int(n_groups)))).first()[
        0
    ]
    archive = spark.read.schema(
        f"{get_declared_schema('futures_prices')}, contract string, root_group int"
    ).parquet(path)
    prices = archive.filter(
        f"root_group IN ({', '.join(map(str, group_ids)) or 'NULL'})"
    ).drop("root_group")
    roots = [row.contract for row in contracts.take(_MOST_NAMED_ROOTS + 1)]
    if len(roots) <= _MOST_NAMED_ROOTS:
        return prices.filter(col("contract").isin(roots))
    return prices.join(contracts, "contract", "left_semi").select(prices.columns)


def _hash_root_to_group(n_groups: int) -> Column:
    return expr(f"pmod(hash(contract), {n_groups})")
