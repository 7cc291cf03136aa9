"""Schemas and readers for the six input tables: four quote feeds, the books and their ticker lists.

Each is stored in the data directory as ``<name>.parquet``, either a single file or a directory of files (for
example, one per ticker or per delivery).
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_FIELD_FEED_SCHEMA = {
    "quote_id": "bigint",
    "quote_ts": "timestamp_ntz",
    "ticker": "string",
    "field_name": "string",
    "field_value": "double",
    "received_at": "timestamp_ntz",
}

INPUT_SCHEMAS = {
    "futures_prices": {
        "quote_id": "bigint",
        "quote_ts": "timestamp_ntz",
        "ticker": "string",
        "px_last": "double",
        "received_at": "timestamp_ntz",
    },
    "futures_risk": _FIELD_FEED_SCHEMA,
    "index_quotes": _FIELD_FEED_SCHEMA,
    "aux_quotes": _FIELD_FEED_SCHEMA,
    "books": {
        "book_id": "bigint",
        "index_code": "string",
        "benchmark_code": "string",
        "rate_code": "string",
        "vol_code": "string",
    },
    "hedge_universe": {"book_id": "bigint", "ticker": "string"},
}

FEEDS = ("futures_prices", "futures_risk", "index_quotes", "aux_quotes")
REFERENCE_TABLES = ("books", "hedge_universe")

# Stored types that the Parquet reader widens to the declared type. Timezone-aware timestamps are read as UTC.
_TYPE_PROMOTIONS = {
    "int": "bigint",
    "float": "double",
    "date": "timestamp_ntz",
    "timestamp": "timestamp_ntz",
}

# With this setting, Spark reads the nanosecond timestamps written by pandas as longs.
_NANOS_AS_LONG_KEY = "spark.sql.legacy.parquet.nanosAsLong"


class SchemaError(ValueError):
    """Raised when an input table is missing a declared column or stores it with an incompatible type."""


def get_declared_schema(name: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return _to_ddl(INPUT_SCHEMAS[name])


def read_input(
    spark: SparkSession, data_dir: str, name: str, files: Iterable[str] | None = None
) -> DataFrame:
    """Read an input table with its declared schema, raising `SchemaError` if the files are incompatible.

    ``files`` restricts the read to the given paths, relative to ``data_dir``.
    """
    nanos_columns = _check_schema(spark, data_dir, name)
    reader = spark.read.schema(_to_ddl(INPUT_SCHEMAS[name] | nanos_columns))
    paths = [f"{name}.parquet"] if files is None else files
    return _convert_nanos_to_timestamps(
        reader.parquet(*(f"{data_dir}/{path}" for path in paths)), nanos_columns
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 1 << 36
) -> DataFrame:
    """Like `read_input`, but stream files as they arrive. A backlog is split into batches of ``max_batch_bytes``."""
    nanos_columns = _check_schema(spark, data_dir, name)
    reader = spark.readStream.schema(
        _to_ddl(INPUT_SCHEMAS[name] | nanos_columns)
    ).option("maxBytesPerTrigger", max_batch_bytes)
    # A file stream accepts a single file only through a glob. The large maxFileAge ensures old files are not skipped.
    return _convert_nanos_to_timestamps(
        reader.option("maxFileAge", "36500d").parquet(f"{data_dir}/{{{name}.parquet}}"),
        nanos_columns,
    )


def _check_schema(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Validate the stored schema against the declared one and return the columns stored as nanoseconds.

    Without this check, applying the declared schema would silently read a missing column as nulls.
    """
    actual_types = dict(spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes)
    nanos_columns, errors = {}, []
    for column, expected in INPUT_SCHEMAS[name].items():
        actual = actual_types.get(column)
        if actual is None:
            errors.append(f"column {column} is missing")
        elif (actual, expected) == ("bigint", "timestamp_ntz") and spark.conf.get(
            _NANOS_AS_LONG_KEY
        ) == "true":
            nanos_columns[column] = actual
        elif expected not in (actual, _TYPE_PROMOTIONS.get(actual)):
            errors.append(f"column {column} is {actual}, expected {expected}")
    if errors:
        raise SchemaError(f"{name} in {data_dir}: {'; '.join(errors)}")
    return nanos_columns


def _convert_nanos_to_timestamps(
    df: DataFrame, nanos_columns: dict[str, str]
) -> DataFrame:
    if not nanos_columns:
        return df
    template = (
        "timestampadd(MICROSECOND, {0} div 1000, TIMESTAMP_NTZ '1970-01-01') AS {0}"
    )
    return df.selectExpr(
        *(
            template.format(column) if column in nanos_columns else column
            for column in df.columns
        )
    )


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in columns.items())
