"""Folder operations on any Hadoop-compatible file system.

Output is written to a hidden staging folder and then renamed, so readers never see a partial write.
Only a `StagingFolder` can be deleted, and each one starts with a new random name. This API therefore
cannot delete anything that the library did not create in the current run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import lru_cache
from urllib.parse import urlsplit

from pyspark import SparkContext
from pyspark.sql import SparkSession


class _FileSystem:
    """Wrapper around a Hadoop FileSystem. Caches class lookups because JVM calls are slow."""

    def __init__(self, context: SparkContext, root: str):
        jvm = context._jvm
        self.location = getattr(jvm, "org.apache.hadoop.fs.Path")
        self.api = self.location(root).getFileSystem(context._jsc.hadoopConfiguration())
        self._locations = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(
            jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray

    def entries(self, path: str) -> list[str]:
        """List the paths in a folder, fetched as a single string to avoid one JVM call per entry."""
        listing = self._as_sequence(
            self._locations(self.api.listStatus(self.location(path)))
        ).mkString("\0")
        return listing.split("\0") if listing else []


@lru_cache
def _file_system(context: SparkContext, scheme: str, authority: str) -> _FileSystem:
    return _FileSystem(context, f"{scheme}://{authority}/" if scheme else "/")


class Folder:
    """A folder path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None if the folder is on HDFS or an object store."""
        fs, hadoop_path = self._resolve()
        uri = fs.makeQualified(hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def uri(self) -> str:
        """Return the fully qualified URI."""
        fs, hadoop_path = self._resolve()
        return fs.makeQualified(hadoop_path).toUri().toString()

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        fs, hadoop_path = self._resolve()
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the file and subfolder names, or an empty list if the folder does not exist."""
        entries = self._file_system().entries(self.path) if self.exists() else []
        return [entry.rpartition("/")[2] for entry in entries]

    def numbers(self, column: str) -> list[int]:
        """Return the integer partition values of the `column=N` subfolders in ascending order."""
        parts = (name.partition("=") for name in self.names())
        return sorted(
            int(value)
            for key, _, value in parts
            if key == column and value.removeprefix("-").isdecimal()
        )

    def create(self) -> None:
        fs, hadoop_path = self._resolve()
        fs.mkdirs(hadoop_path)

    def add_file(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        fs, hadoop_path = (self / name)._resolve()
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    def move_to(self, target: Folder) -> None:
        """Move the folder with a single rename and update `self.path`. Fails if `target` exists."""
        fs, source_path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path):
            raise FileExistsError(f"{target} already exists")
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not rename {self} to {target}")
        self.path = target.path

    @contextmanager
    def drafting(self) -> Iterator[StagingFolder]:
        """Yield a staging subfolder and delete it if the block raises."""
        staging = StagingFolder(self)
        try:
            yield staging
        except Exception:
            staging.remove()
            raise

    def _file_system(self) -> _FileSystem:
        return _file_system(self.spark.sparkContext, *urlsplit(self.path)[:2])

    def _resolve(self):
        fs = self._file_system()
        return fs.api, fs.location(self.path)


class StagingFolder(Folder):
    """A folder owned by the current run. Its name hides it from Spark's readers until it is moved."""

    def __init__(self, parent: Folder, prefix: str = "_draft"):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def part(self, column: str, value: int) -> StagingFolder:
        """Return the `column=value` subfolder created by a partitioned write to this staging folder."""
        partition = StagingFolder(self)
        partition.path = f"{self.path}/{column}={value:d}"
        return partition

    def remove(self) -> None:
        fs, hadoop_path = self._resolve()
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the Spark application ends."""
        fs, hadoop_path = self._resolve()
        fs.deleteOnExit(hadoop_path)
