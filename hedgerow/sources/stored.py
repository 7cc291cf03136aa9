"""Versioned Parquet storage for derived tables that tolerates interrupted writes.

Each write goes to a new numbered version directory and commits by adding a small manifest. Readers ignore
directories without one, so they never see partial writes, and nothing is ever overwritten or deleted. A
version holds either a full snapshot or a delta of rows appended to or merged into its ``parent``.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass
from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, year
from pyspark.sql.types import StructType

from hedgerow.sources.folders import FileListing, Folder

DELETED_COLUMN = "_deleted"

_MANIFEST_FILE = "_manifest.json"
_YEAR_COLUMN = "trade_year"

# Above this many versions, the most recent ones are compacted to keep reads cheap.
_MAX_VERSIONS = 8


@dataclass(frozen=True)
class Layout:
    """Sort order and partitioning of a table's files, which enable data skipping on selective reads."""

    #: SQL expressions to sort each file by, so that Parquet statistics can prune most pages.
    order: Sequence[str] = ()
    #: Whether to partition by the year of ``trade_date``.
    by_year: bool = False


def make_monthly_layout(series_key: str) -> Layout:
    """Return a layout optimized for reading recent dates across all series, or older dates for a few."""
    return Layout((_YEAR_COLUMN, "month(trade_date)", series_key), by_year=True)


@dataclass(frozen=True)
class _VersionManifest:
    """Manifest of a committed write. Rows are merged into ``parent`` on ``keys``, or appended if ``keys`` is empty."""

    name: str
    parent: str | None
    keys: Sequence[str]
    schema: dict
    by_year: bool
    files: FileListing
    stamp: Mapping[str, str]

    @property
    def n_bytes(self) -> int:
        return sum(size for size, _ in self.files.values())


class StoredTable:
    """A versioned, single-writer table at ``path``, updated by either appends or merges.

    ``stamp`` is a fingerprint of the table's inputs; a table last written with a different one is stale. Passing
    ``version`` pins this instance to read from and build on that version, ignoring later writes by others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stamp: Mapping[str, str] | None = None,
        layout: Layout = Layout(),
        version: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._stamp = dict(stamp or {})
        self._layout = layout
        self._pinned = version
        self._last_number: int | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions())

    def version(self) -> str:
        """Return the current version name, which can be used to reopen this snapshot."""
        return self._versions()[-1].name

    def columns(self) -> list[str]:
        return StructType.fromJson(self._versions()[0].schema).names

    def is_usable(self, verify: bool = False) -> bool:
        """Return whether the table is committed, matches every entry of the stamp and has no corrupt files.

        Files modified after the write are decoded to validate their page checksums. With ``verify``, all files are
        checked, which also detects corruption that is not visible in file metadata.
        """
        try:
            versions = self._versions()
            if not versions or not self._stamp.items() <= versions[-1].stamp.items():
                return False
            return all(self._is_intact(version, verify) for version in versions)
        except (Py4JJavaError, PySparkException, ValueError):
            return False

    def read(self, since: date | None = None) -> DataFrame:
        """Read the current snapshot, optionally from date ``since`` onward. Later writes do not affect the result."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"no finished table in {self._folder.path}")
        return self._combine(versions, since)

    def write(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them read back from storage."""
        return self._add_version(rows, onto=[])

    def append(
        self, rows: DataFrame, condense: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Append ``rows`` and return them read back from storage. ``condense`` is applied during compaction."""
        appended_df = self._add_version(rows, onto=self._versions())
        self._fold(condense)
        return appended_df

    def merge(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows``, which must have unique, non-null keys. A row with `DELETED_COLUMN` true deletes its key.

        Only ``rows`` are written, and the merge is idempotent.
        """
        if DELETED_COLUMN not in rows.columns:
            rows = rows.withColumn(DELETED_COLUMN, lit(False))
        if versions := self._versions():
            self._add_version(rows, onto=versions, keys=keys)
            self._fold(lambda df: df)
        else:
            self.write(rows.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN))

    def current_paths(self) -> list[str]:
        """Return the directories of the current snapshot. Older ones can be deleted once they have no readers."""
        return [f"{self._folder.path}/{version.name}" for version in self._versions()]

    def next_version_path(self) -> str:
        """Return the directory that the next write will use."""
        return f"{self._folder.path}/{_format_version_dir(self._newest_number() + 1)}"

    def _newest_number(self) -> int:
        """Return the highest version number, listing the directory once and then only probing for newer versions."""
        if self._last_number is None:
            numbers = (
                int(name[1:])
                for name in self._folder.names()
                if re.fullmatch(r"v\d{8}", name)
            )
            self._last_number = max(numbers, default=0)
        while self._folder.has(_format_version_dir(self._last_number + 1)):
            self._last_number += 1
        return self._last_number

    def _manifest(self, name: str) -> _VersionManifest | None:
        text = self._folder.read_text(f"{name}/{_MANIFEST_FILE}")
        try:
            return None if text is None else _VersionManifest(**json.loads(text))
        except TypeError as exc:
            raise ValueError(
                f"{self._folder.path}/{name} has a manifest of another format"
            ) from exc

    def _versions(self) -> list[_VersionManifest]:
        """Return the pinned or latest committed version and its ancestors, oldest first."""
        names = (
            [self._pinned]
            if self._pinned
            else map(_format_version_dir, range(self._newest_number(), 0, -1))
        )
        latest = next(filter(None, map(self._manifest, names)), None)
        versions = [latest] if latest else []
        while versions and (parent := versions[0].parent):
            versions.insert(0, self._manifest(parent))
            if versions[0] is None:
                raise ValueError(f"{self._folder.path} has lost its subfolder {parent}")
        return versions

    def _add_version(
        self, rows: DataFrame, onto: list[_VersionManifest], keys: Sequence[str] = ()
    ) -> DataFrame:
        path, (sort_exprs, by_year) = self.next_version_path(), astuple(self._layout)
        output_df = (
            rows.withColumn(_YEAR_COLUMN, year("trade_date")).hint(
                "rebalance", _YEAR_COLUMN
            )
            if by_year
            else rows
        )
        if sort_exprs:
            output_df = output_df.sortWithinPartitions(*map(expr, sort_exprs))
        output_df.write.parquet(
            path, partitionBy=_YEAR_COLUMN if by_year else None, compression="zstd"
        )

        name = path.rpartition("/")[2]
        parent = onto[-1].name if onto else None
        files = self._folder.data_files(name)
        version = _VersionManifest(
            name, parent, keys, rows.schema.jsonValue(), by_year, files, self._stamp
        )
        self._folder.write_text(f"{name}/{_MANIFEST_FILE}", json.dumps(asdict(version)))
        self._pinned = self._pinned and name
        return self._load(version)

    def _fold(self, condense: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the most recent versions when there are more than `_MAX_VERSIONS`.

        Beyond the last two, an older version is included only if it is no larger than the newer ones combined, so
        small changes never rewrite a large table.
        """
        retained = self._versions()
        if len(retained) > _MAX_VERSIONS:
            retained, to_compact = retained[:-2], retained[-2:]
            while retained and retained[-1].n_bytes <= sum(
                version.n_bytes for version in to_compact
            ):
                to_compact.insert(0, retained.pop())
            self._add_version(
                condense(self._combine(to_compact)),
                onto=retained,
                keys=to_compact[0].keys,
            )

    def _combine(
        self, versions: list[_VersionManifest], since: date | None = None
    ) -> DataFrame:
        """Combine consecutive versions. Only merge deltas are deduplicated by key; other rows are not aggregated."""
        base_df, *deltas = (self._load(version, since) for version in versions)
        keys = list(versions[-1].keys)
        if not keys:
            return reduce(DataFrame.unionByName, deltas, base_df)
        numbered_deltas = (
            df.withColumn("_order", lit(order)) for order, df in enumerate(deltas)
        )
        changes_df = latest_df = reduce(DataFrame.unionByName, numbered_deltas)
        if len(deltas) > 1:
            value_columns = [
                column for column in deltas[0].columns if column not in keys
            ]
            latest_df = changes_df.groupBy(*keys).agg(
                *(max_by(name, "_order").alias(name) for name in value_columns)
            )
        if DELETED_COLUMN not in base_df.columns:
            latest_df = latest_df.filter(f"NOT {DELETED_COLUMN}")
        unchanged_df = base_df.join(changes_df, keys, "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(latest_df.select(*base_df.columns))

    def _is_intact(self, version: _VersionManifest, verify: bool) -> bool:
        actual = self._folder.data_files(version.name)
        if actual.keys() != version.files.keys() or any(
            actual[name][0] != version.files[name][0] for name in actual
        ):
            return False
        to_verify = [
            f"{self._folder.path}/{name}"
            for name in actual
            if verify or actual[name] != version.files[name]
        ]
        if to_verify:
            reader = self._spark.read.schema(StructType.fromJson(version.schema))
            df = reader.option("parquet.page.verify-checksum.enabled", True).parquet(
                *to_verify
            )
            df.write.format("noop").mode("append").save()
        return True

    def _load(self, version: _VersionManifest, since: date | None = None) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self._spark.read.schema(
            schema.add(_YEAR_COLUMN, "integer") if version.by_year else schema
        )
        df = reader.parquet(f"{self._folder.path}/{version.name}")
        if since:
            df = df.filter(
                f"trade_date >= DATE '{since}'"
                + f" AND {_YEAR_COLUMN} >= {since.year}" * version.by_year
            )
        return df.drop(_YEAR_COLUMN) if version.by_year else df


def _format_version_dir(number: int) -> str:
    return f"v{number:08d}"
