"""Directory utilities for any file system Spark is configured to use (HDFS, object store, local disk)."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

#: Maps each file's relative path to its size and modification time.
FileListing = dict[str, list[int]]


def new_run_folder(spark: SparkSession, parent: str | None = None) -> str:
    """A fresh path for one run's tables, under ``parent`` or the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave both unset; it then gets a temporary folder that lasts until Python exits.
    """
    base_dir = (
        parent
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir:
        return f"{str(base_dir).rstrip('/')}/hedgerow-{uuid.uuid4().hex}"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "on a cluster, pass out_dir or set spark.checkpoint.dir to a folder all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="hedgerow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


class Folder:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._location, name))

    def data_files(self, name: str) -> FileListing:
        """List the files Spark would read from the file or subdirectory ``name``; empty if it does not exist."""

        def walk(status, path: str) -> Iterator[tuple[str, list[int]]]:
            if not status.isDirectory():
                yield path, [status.getLen(), status.getModificationTime()]
                return
            for child in self._files.listStatus(status.getPath()):
                if not (child_name := child.getPath().getName()).startswith((".", "_")):
                    yield from walk(child, f"{path}/{child_name}")

        if not self.has(name):
            return {}
        return dict(
            sorted(
                walk(
                    self._files.getFileStatus(self._hadoop_path(self._location, name)),
                    name,
                )
            )
        )

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(
            *(self._hadoop_path(self._location, entry) for entry in (name, new_name))
        ):
            raise OSError(f"could not create {self.path}/{new_name}")

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        file_path = self._hadoop_path(self._location, name)
        if not self._files.exists(file_path):
            return None
        stream = self._files.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        stream = self._files.create(
            self._hadoop_path(self._location, f"{name}.draft"), False
        )
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(f"{name}.draft", name)
