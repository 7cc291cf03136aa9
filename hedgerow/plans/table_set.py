"""Versioned tables that an incremental job commits as a unit."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hedgerow.plans.workspace import Workspace
from hedgerow.sources.folders import FileListing, Folder
from hedgerow.sources.stored import DELETED_COLUMN, Layout, StoredTable


class VersionedTableSet:
    """A snapshot of the tables named in ``layouts`` as of the job's last `commit`.

    A commit records each table's version and the input files merged so far. Later writes, whether from an
    interrupted run or another job that shares a table, are ignored, so the tables stay mutually consistent.

    Until `apply` brings a table up to date, its fingerprint excludes ``changing_inputs``, so other jobs
    never mistake it for current. A commit made with a different ``premise`` is treated as invalid.
    """

    def __init__(
        self,
        workspace: Workspace,
        job: str,
        layouts: Mapping[str, Layout],
        changing_inputs: Sequence[str],
        premise: str = "",
    ):
        self._workspace = workspace
        self._layouts = layouts
        self._changing = changing_inputs
        self._premise = premise
        self._commits = Folder(workspace.spark, f"{workspace.out_dir}/{job}_commits")
        file_names = self._commits.names()
        commit_files = [name for name in file_names if name.endswith(".json")]
        last_commit = (
            json.loads(self._commits.read_text(commit_files[-1]))
            if commit_files
            else {"versions": {}, "files": {}}
        )
        self._next_commit = (
            int(file_names[-1].partition(".")[0]) + 1 if file_names else 1
        )
        self._is_committed = last_commit.get("premise") == premise
        self._tables = {
            name: self._open(name, changing_inputs, last_commit["versions"].get(name))
            for name in layouts
        }
        self.merged_files: dict[str, FileListing] = last_commit["files"]

    def __getitem__(self, name: str) -> StoredTable:
        return self._tables[name]

    def can_go_on(self) -> bool:
        """Return whether the job can resume: the committed tables are usable and all merged files are unchanged."""
        current_files = self._workspace.input_files
        return (
            self._is_committed
            and all(
                files.items() <= current_files[feed].items()
                for feed, files in self.merged_files.items()
            )
            and all(
                table.is_usable(self._workspace.verify)
                for table in self._tables.values()
            )
        )

    def apply(
        self,
        name: str,
        changes: DataFrame,
        keys: Sequence[str],
        is_current: bool = True,
    ) -> None:
        """Upsert or delete rows by their ``change_kind``. If ``is_current`` is set, other jobs may reuse the table."""
        table = self._tables[name] = self._open(
            name, () if is_current else self._changing, self[name].version()
        )
        table.merge(
            changes.selectExpr(
                *table.columns(), f"change_kind = 'delete' AS {DELETED_COLUMN}"
            ),
            keys,
        )

    def replace(self, name: str, df: DataFrame, is_current: bool = True) -> DataFrame:
        """Overwrite a table with ``df`` and return it as read from storage. See `apply` for ``is_current``."""
        self._tables[name] = self._open(
            name, () if is_current else self._changing, None
        )
        return self[name].write(df)

    def commit(self, merged_feeds: Sequence[str] = ()) -> None:
        """Record the current table versions and mark all current files of ``merged_feeds`` as merged."""
        self.merged_files = {
            feed: self._workspace.input_files[feed] for feed in merged_feeds
        }
        versions = {name: table.version() for name, table in self._tables.items()}
        record = json.dumps(
            {"versions": versions, "files": self.merged_files, "premise": self._premise}
        )
        self._commits.write_text(f"{self._next_commit:08d}.json", record)
        self._next_commit, self._is_committed = self._next_commit + 1, True

    def _open(
        self, name: str, excluded_inputs: Sequence[str], version: str | None
    ) -> StoredTable:
        return self._workspace.stored(
            name, excluded_inputs, layout=self._layouts[name], version=version
        )
