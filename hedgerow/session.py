"""Spark session builders tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITION_KEYS = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.shuffle.partitions",
)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# This much Parquet holds about 400,000 quotes, and roughly as many rows after the fan-out to books. One task can sort
# that in memory.
_FEED_BYTES_PER_PARTITION = 4 << 20
_MIN_PARTITIONS = 8

# Each task sorts all the quotes it reads. Spark's default 128 MB Parquet split would decompress to gigabytes.
_MAX_SCAN_PARTITION_BYTES = 16 << 20

# AQE coalesces shuffle partitions by compressed size. At the default 64 MB, sorting daily closes takes 500 MB.
_MAX_COALESCED_PARTITION_BYTES = 16 << 20

_DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Quotes compress to a few bytes per row, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # A study generates hundreds of classes. Evicting them forces recompilation and another JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under spark-submit; ``config`` overrides the defaults."""
    builder = SparkSession.builder.appName("hedgerow").config(
        map={**_DEFAULT_SPARK_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    configured = (spark.conf.get(key, None) for key in _SHUFFLE_PARTITION_KEYS)
    return int(next(filter(None, configured), spark.sparkContext.defaultParallelism))


def build_sized_session(spark: SparkSession, feed_bytes: int) -> SparkSession:
    """Return a session sized to limit task memory and disk usage as the feeds grow.

    Scan and shuffle partition counts scale with ``feed_bytes``, and Spark removes shuffle files after each write
    instead of waiting for garbage collection. The session shares the context and all other settings of ``spark``,
    which is not modified. For small feeds, ``spark`` itself is returned.
    """
    n_partitions = feed_bytes // _FEED_BYTES_PER_PARTITION
    if n_partitions < _MIN_PARTITIONS:
        return spark
    overrides = dict.fromkeys(
        _SHUFFLE_PARTITION_KEYS, str(max(n_partitions, get_shuffle_partitions(spark)))
    )
    conf = spark._jsparkSession.sessionState().conf()
    overrides[_MAX_PARTITION_BYTES_KEY] = str(
        min(conf.filesMaxPartitionBytes(), _MAX_SCAN_PARTITION_BYTES)
    )
    advisory_entry = getattr(
        spark._jvm, "org.apache.spark.sql.internal.SQLConf"
    ).ADVISORY_PARTITION_SIZE_IN_BYTES()
    overrides[_ADVISORY_PARTITION_SIZE_KEY] = str(
        min(conf.getConf(advisory_entry), _MAX_COALESCED_PARTITION_BYTES)
    )
    session = spark.newSession()
    settings = {_SHUFFLE_CLEANUP_KEY: "true", **spark.conf.getAll, **overrides}
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
