"""Inputs, output directory, settings and derived tables for a single run."""

import hashlib
import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from functools import partial
from threading import Lock
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hedgerow.session import build_sized_session
from hedgerow.settings import DEFAULTS, Settings
from hedgerow.sources.folders import Folder, new_run_folder
from hedgerow.sources.inputs import INPUT_SCHEMAS, REFERENCE_TABLES
from hedgerow.sources.stored import StoredTable


class Workspace:
    """Base class for a set of named tables, each declared with `table` and defined at most once per run.

    Tables stay lazy unless passed to `store`, which materializes them as Parquet in ``out_dir``. This truncates the
    lineage, so consumers neither recompute a table nor depend on the executors that built it. With ``verify``, a stored
    table is fully decoded before reuse. All tables use a session sized for the input files by `build_sized_session`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        settings: Settings = DEFAULTS,
        verify: bool = False,
    ):
        self.data_dir = str(data_dir).rstrip("/")
        self.out_dir = str(out_dir or new_run_folder(spark)).rstrip("/")
        self.settings = settings
        self.verify = verify
        self.outcomes: dict[str, str] = {}
        input_folder = Folder(spark, self.data_dir)
        self.input_files = {
            name: input_folder.data_files(f"{name}.parquet") for name in INPUT_SCHEMAS
        }
        input_bytes = sum(
            size for files in self.input_files.values() for size, _ in files.values()
        )
        self.spark = build_sized_session(spark, input_bytes)
        self._to_store: set[str] = set()
        self._frames: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def store(self, *names: str) -> Self:
        """Materialize the named tables, reusing any valid copies in ``out_dir``.

        Tables are submitted to Spark concurrently, and each waits only for its own dependencies. ``outcomes``
        records whether each was 'built' or 'reused'.
        """
        self._to_store.update(names)
        self.side_by_side(*(partial(getattr, self, name) for name in names))
        return self

    def side_by_side(self, *actions: Callable[[], object]) -> list:
        """Run blocking Spark actions concurrently and return their results."""
        with ThreadPoolExecutor(len(actions)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(action))
                for action in actions
            ]
        return [future.result() for future in futures]

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in its own scratch directory, for use by this run only."""
        return StoredTable(
            self.spark, new_run_folder(self.spark, f"{self.out_dir}/scratch")
        ).write(df)

    def stores(self, name: str) -> bool:
        """Return whether this run materializes the table, making it the cheapest source for its data."""
        return name in self._to_store

    def stored(
        self, name: str, excluded_inputs: Sequence[str] = (), **options
    ) -> StoredTable:
        """Return the `StoredTable` for ``name`` in ``out_dir``, configured with ``options``.

        Its fingerprint covers the settings it depends on and the name, size and modification time of every input
        file, so a change to any of them invalidates it. ``excluded_inputs`` are left out of the fingerprint.
        """
        descriptor = getattr(type(self), name, None)
        uses = getattr(descriptor, "uses", ())
        unread = getattr(descriptor, "unread", ())
        settings = {
            key: repr(value)
            for key, value in asdict(self.settings).items()
            if uses is None or key in uses
        }
        input_hashes = {
            key: hashlib.sha256(json.dumps([self.data_dir, files]).encode()).hexdigest()
            for key, files in self.input_files.items()
            if key not in (*unread, *excluded_inputs)
        }
        return StoredTable(
            self.spark, f"{self.out_dir}/{name}", input_hashes | settings, **options
        )

    def _resolve(self, name: str, define: Callable[[Self], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name in self._to_store and name not in self.outcomes:
                target = self.stored(name)
                can_reuse = target.is_usable(self.verify)
                self._frames[name] = (
                    target.read() if can_reuse else target.write(define(self))
                )
                self.outcomes[name] = "reused" if can_reuse else "built"
            elif name not in self._frames:
                self._frames[name] = define(self)
            return self._frames[name]


class _TableDescriptor:
    def __init__(
        self,
        define: Callable[[Workspace], DataFrame],
        uses: Sequence[str] | None,
        unread: Sequence[str],
    ):
        self.define = define
        self.uses = uses
        self.unread = unread

    def __get__(self, workspace: Workspace | None, owner: type) -> "DataFrame | _Table":
        return (
            self
            if workspace is None
            else workspace._resolve(self.define.__name__, self.define)
        )


def table(define: Callable[[Workspace], DataFrame]) -> DataFrame:
    """Declare a `Workspace` table. A stored copy is rebuilt when any setting changes."""
    return _TableDescriptor(define, uses=None, unread=())


def table_using(
    *settings: str, lists: bool = True
) -> Callable[[Callable[[Workspace], DataFrame]], DataFrame]:
    """Like `table`, but depend only on the named settings, so changes to others do not invalidate a stored copy.

    Pass ``lists=False`` for a table built from the feeds alone, to also ignore changes to the books and ticker lists.
    """
    return lambda define: _TableDescriptor(
        define, uses=settings, unread=() if lists else REFERENCE_TABLES
    )
