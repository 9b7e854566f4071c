"""Versioned Parquet tables that support full overwrites or upserts.

Data files are immutable. Each change is written to a new numbered folder, so a failed write leaves the
previous version readable, and in-flight readers are unaffected by the next change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from swipelake.batches import BATCH_ID
from swipelake.folders import Folder
from swipelake.operators.joins import null_safe_join
from swipelake.operators.versions import get_max_row_per_key, deduplicate_by_key
from swipelake.schemas import extend_schema
from swipelake.sinks.numbered import VERSION, NumberedFolders
from swipelake.sizes import fits_broadcast
from swipelake.sources.files import read_files

# Compact once the pending changes exceed this multiple of the snapshot size.
_MAX_GROWTH = 4


class SnapshotTable:
    """A table whose current contents are stored in its latest `version=N` subfolder."""

    def __init__(self, folder: Folder, schema: StructType):
        self.schema = schema
        self._versions = NumberedFolders(folder, VERSION)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with `df`, retaining the previous version for in-flight readers."""
        if self._versions.folder.numbers(BATCH_ID):
            raise FileExistsError(
                f"{self._versions.folder} holds the batches of a layer, not a table with versions"
            )
        self._versions.write_next(
            df.select(*self.schema.names).write.partitionBy(*partition_by).parquet
        )
        self._versions.keep_newest(2)

    def read(self) -> DataFrame:
        latest_paths = [
            self._versions[version].path for version in self._versions.numbers()[-1:]
        ]
        return read_files(self._versions.folder.spark, latest_paths, self.schema)


def save_table(df: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite the snapshot table in `folder` with `df` and read it back."""
    table = SnapshotTable(folder, df.schema)
    table.replace(df)
    return table.read()


class UpsertTable:
    """A merge-on-read table with one row per key, updated by numbered batches of upserts.

    An upsert writes only its own rows to `changes`, and `read` merges them with the latest version in
    `snapshots`. When the pending changes become too large or too numerous, they are compacted into
    a new snapshot. The cost of an upsert therefore scales with batch size rather than table size.

    Args:
        precedence: ordering columns for rows with the same key. The greatest row is kept, and ties keep
            the existing row. If empty, the row from the later batch is kept.
        max_pending: maximum number of pending change batches before compaction.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        max_pending: int = 48,
    ):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self._precedence = list(precedence)
        self._max_pending = max_pending
        # Version 0 is the initial snapshot, and batch N produces version N + 1.
        self._snapshots = NumberedFolders(folder / "snapshots", VERSION)
        self._changes = NumberedFolders(folder / "changes", VERSION)

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot from the materialized `df`, unless the table already exists."""
        if self._version() is None:
            df = df.select(*self.schema.names)
            initial_df = (
                deduplicate_by_key(df, self.keys, self._one_per_key)
                if self._precedence
                else df
            )
            self._snapshots.write(0, initial_df.write.parquet)

    def has_batches(self) -> bool:
        return self.has_batch(0)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been applied. Assumes batch IDs arrive in ascending order."""
        return (self._version() or 0) > batch_id

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, reading it once. Replaying an already applied batch leaves the table unchanged.

        Keys in `df` must be unique unless the table has precedence columns.
        """
        if self.has_batch(batch_id):
            # A stateful stream commits its state only after every partition has been consumed.
            df.count()
        elif not self._snapshots.numbers():
            self._snapshots.write(batch_id + 1, self._one_per_key(df).write.parquet)
        else:
            self._changes.write(
                batch_id + 1, df.select(*self.schema.names).write.parquet
            )
            snapshot_dir, *pending_dirs = self._parts()
            pending_bytes = sum(folder.size() for folder in pending_dirs)
            if (
                len(pending_dirs) > self._max_pending
                or pending_bytes > _MAX_GROWTH * snapshot_dir.size()
            ):
                self.compact()

    def compact(self) -> None:
        """Merge pending changes into a new snapshot so that readers no longer have to merge them."""
        if len(self._parts()) > 1:
            previous_version = self._snapshots.numbers()[-1]
            self._snapshots.write(self._version(), self.read().write.parquet)
            self._snapshots.remove_before(previous_version)
            self._changes.remove_before(previous_version + 1)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        spark = self.folder.spark
        paths = [folder.path for folder in self._parts()]
        snapshot_df = read_files(spark, paths[:1], self.schema)
        if len(paths) <= 1:
            return snapshot_df
        versioned_schema = extend_schema(self.schema, version=LongType())
        changes_df = read_files(
            spark, paths[1:], versioned_schema, basePath=self._changes.folder.path
        )
        snapshot_df = snapshot_df.withColumn(VERSION, F.lit(0))
        if not fits_broadcast(changes_df):
            return deduplicate_by_key(
                changes_df.unionByName(snapshot_df), self.keys, self._winners
            ).drop(VERSION)
        # The changes are small, so broadcast their keys and shuffle only the matching snapshot rows.
        changed_keys_df = F.broadcast(changes_df.select(*self.keys))
        matched_df, unmatched_df = (
            null_safe_join(snapshot_df, changed_keys_df, self.keys, how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.unionByName(
            self._winners(changes_df.unionByName(matched_df))
        ).drop(VERSION)

    def _winners(self, df: DataFrame) -> DataFrame:
        if self._precedence:
            df = df.withColumn(VERSION, -F.col(VERSION))
        return get_max_row_per_key(df, self.keys, [*self._precedence, VERSION])

    def _version(self) -> int | None:
        return max(self._snapshots.numbers() + self._changes.numbers(), default=None)

    def _parts(self) -> list[Folder]:
        """Return the latest snapshot folder, followed by the change folders written after it."""
        snapshot_versions = self._snapshots.numbers()
        if not snapshot_versions:
            return []
        pending_dirs = [
            self._changes[version]
            for version in self._changes.numbers()
            if version > snapshot_versions[-1]
        ]
        return [self._snapshots[snapshot_versions[-1]], *pending_dirs]

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        return (
            get_max_row_per_key(df, self.keys, self._precedence)
            if self._precedence
            else df
        )
