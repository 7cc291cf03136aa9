"""Helpers for reading corpus tables and checkpointing intermediate results to storage that survives executor loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from hedgerow.sources.folders import new_run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Compute the rows once, into a new table under ``spark.checkpoint.dir``, and read them from there.

    Besides cutting the lineage this tells the optimizer their size, so that it broadcasts them only if they are small.
    """
    path = f"{new_run_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows by hashing ``doc_id``. Intended for narrow rows."""
    # Pre-filter to about twice max_rows in total. With only a limit, every task would send max_rows to a single task.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    id_hash = xxhash64("doc_id")
    return (
        df.filter(id_hash / 2.0**64 + 0.5 < fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
