"""Layer storage: each batch is written to its own `batch_id=N` subfolder as a few compact files."""

import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipelake.batches import BATCH_ID, BatchStore
from swipelake.folders import StagingFolder, Folder
from swipelake.session import with_settings
from swipelake.sinks.numbered import VERSION
from swipelake.sinks.sizing import (
    FILE_BYTES,
    BatchSize,
    repartition_for_write,
    batch_size_agg,
    measure_batch,
    parsing_file_count,
    estimate_row_bytes,
)
from swipelake.sources.files import (
    FORMAT_OPTIONS,
    empty_dataframe,
    read_files,
    stream_files,
)
from swipelake.workspace import staged

log = logging.getLogger(__name__)

# Spark sorts rows for a partitioned write unless a task is allowed more concurrent writers than it needs.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# Each open file buffers a row group. Halve Parquet's default size so two writers use the memory of one.
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(64 << 20)}

type RejectSink = Callable[[DataFrame], None]


class Layer:
    """Writes, reads and prunes the batches of one layer.

    Args:
        keep: number of most recent batches to retain, or None to retain all.
        file_bytes: approximate maximum uncompressed size of each file.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        file_format: str = "parquet",
        keep: int | None = None,
        file_bytes: int = FILE_BYTES,
    ):
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"unknown file format {file_format!r}; use one of {', '.join(FORMAT_OPTIONS)}"
            )
        if keep is not None and keep < 1:
            raise ValueError("keep must be at least 1, or None to keep every batch")
        self.folder = folder
        self.schema = schema
        self._format = file_format
        self._keep = keep
        self._file_bytes = file_bytes
        self._batches = BatchStore(folder)

    def batch_ids(self) -> list[int]:
        """Return the stored batch IDs, oldest first."""
        return list(self._batches.current())

    def has_batches(self) -> bool:
        return bool(self.batch_ids())

    def write_batch(
        self,
        df: DataFrame,
        batch_id: int,
        size: BatchSize | None = None,
        set_aside: RejectSink | None = None,
    ) -> None:
        """Publish one batch idempotently, then apply retention.

        Empty batches are skipped so that idle periods don't evict real data. `df` is evaluated once:
        if `size` is not given, it is staged in a hidden folder and measured during that write.
        `set_aside` works as in `replace`, and requires a known, nonzero `size` for the accepted rows.
        """
        if set_aside and not (size and size.rows):
            raise ValueError(
                "rejects can be set aside only from a measured batch that has accepted rows"
            )
        if size is None:
            df = df.select(*self.schema.names)
            observation = Observation()
            bytes_per_row = estimate_row_bytes(df)
            with staged(
                df.observe(observation, batch_size_agg(bytes_per_row)), self.folder
            ) as staged_df:
                self.write_batch(
                    staged_df,
                    batch_id,
                    measure_batch(staged_df, bytes_per_row, observation),
                )
        elif size.rows:
            df = size.gathered(df, size.files(self._file_bytes))
            self._publish(
                batch_id,
                (
                    self._sifted(df, set_aside, size)
                    if set_aside
                    else self._drafted(df, size)
                ),
            )

    def write_through(self, df: DataFrame, batch_id: int, max_size: BatchSize) -> None:
        """Like `write_batch`, for rows parsed during the write from source records of known size `max_size`."""
        if not max_size.rows:
            self.folder.create()
            return
        staging_dir = self._drafted(
            max_size.gathered(df, parsing_file_count(max_size.bytes, self._file_bytes)),
            max_size,
        )
        if read_files(
            staging_dir.spark, [staging_dir.path], self.schema, self._format
        ).isEmpty():
            staging_dir.remove()
        else:
            self._publish(batch_id, staging_dir)

    def append(self, df: DataFrame) -> None:
        """Publish a batch job's output as the next batch, without repartitioning it."""
        self._publish(max(self.batch_ids(), default=-1) + 1, self._drafted(df))

    def replace(
        self,
        df: DataFrame,
        through: int | None = None,
        set_aside: RejectSink | None = None,
    ) -> None:
        """Replace all batches, or those with IDs up to and including `through`, with `df`. A stream may append more.

        Replaced batches stay in storage for in-flight readers and are listed by `expired`.
        If `set_aside` is given, the layer keeps rows where `accepted` is true and passes the rejected rows to it.
        """
        if self.folder.numbers(VERSION):
            raise FileExistsError(
                f"{self.folder} holds a table with versions, not a layer"
            )
        self._batches.replace_all(
            self._sifted(df, set_aside) if set_aside else self._drafted(df), through
        )

    def backfill(self, df: DataFrame, scatter: Column) -> None:
        """Publish one batch per `batch_id` value in `df` in a single write, then apply retention.

        `scatter` is the salt that distributes a large batch across its files; see `repartition_for_write`.
        """
        sizes_df = df.groupBy(BATCH_ID).agg(
            F.sum(estimate_row_bytes(df)).alias("bytes")
        )
        repartitioned_df = repartition_for_write(
            df, BATCH_ID, sizes_df, scatter, self._file_bytes
        )
        with self.folder.drafting() as staging_dir:
            self._writer(
                repartitioned_df.select(*self.schema.names, BATCH_ID)
            ).partitionBy(BATCH_ID).save(staging_dir.path)
            for batch_id in staging_dir.numbers(BATCH_ID):
                self._batches.publish(batch_id, staging_dir.part(BATCH_ID, batch_id))
            staging_dir.remove()
        self.prune()

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default. A missing layer is treated as empty."""
        batch_dirs = self._batches.current()
        return self._read(
            [
                batch_dirs[batch_id].path
                for batch_id in (batch_dirs if batch_ids is None else batch_ids)
            ]
        )

    def read_batches(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Like `read`, with an added `batch_id` column."""
        batch_id_col = F.regexp_extract("_metadata.file_path", r"=(-?\d+)/[^/]+\z", 1)
        return self.read(batch_ids).withColumn(BATCH_ID, batch_id_col.cast("bigint"))

    def snapshot(self) -> set[str]:
        """Return the paths of the current batch folders. New batches and replays do not modify these folders."""
        return {folder.path for folder in self._batches.current().values()}

    def read_snapshots(
        self, snapshots: Sequence[set[str]]
    ) -> tuple[DataFrame, list[Column]]:
        """Read several snapshots in one scan, returning the rows and a filter predicate for each snapshot."""
        folder_name = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        df = self._read(sorted(set().union(*snapshots))).withColumn(
            "_folder", folder_name
        )
        return df, [
            F.col("_folder").isin([path.rpartition("/")[2] for path in paths])
            for paths in snapshots
        ]

    def stream(self) -> DataFrame:
        """Stream the existing and future batches of a Parquet layer."""
        self.folder.create()
        return stream_files(self.folder, self.schema)

    def prune(self) -> None:
        """Delete expired batches written by this run, leaving everything else in the folder untouched."""
        if self._keep:
            self._batches.remove_own(self.expired())

    def expired(self) -> list[Folder]:
        """Return the folders that are past retention or have been replaced. They can be deleted manually."""
        return self._batches.expired(self._keep)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        # With retention enabled, a batch may expire mid-read. Otherwise a missing file is an error.
        options = {
            "recursiveFileLookup": "true",
            "ignoreMissingFiles": str(self._keep is not None),
        }
        return read_files(
            self.folder.spark, paths, self.schema, self._format, **options
        )

    def _drafted(self, df: DataFrame, size: BatchSize | None = None) -> StagingFolder:
        writer = self._writer(df.select(*self.schema.names), size)
        with self.folder.drafting() as staging_dir:
            writer.save(staging_dir.path)
        return staging_dir

    def _sifted(
        self, df: DataFrame, set_aside: RejectSink, size: BatchSize | None = None
    ) -> StagingFolder:
        """Stage the accepted rows. The write is partitioned by `accepted`, so `set_aside` scans only the rejects."""
        spark = df.sparkSession
        writer = self._writer(
            df.select(*self.schema.names, F.col("accepted").cast("int")), size
        )
        with self.folder.drafting() as staging_dir:
            with with_settings(spark, _CONCURRENT_WRITER_CONF):
                writer.options(**_ROW_GROUP_OPTIONS).partitionBy("accepted").save(
                    staging_dir.path
                )
            accepted_dir, rejected_dir = staging_dir.part(
                "accepted", 1
            ), staging_dir.part("accepted", 0)
            rejected_df = read_files(
                spark,
                [rejected_dir.path] if rejected_dir.exists() else [],
                self.schema,
                self._format,
            )
            set_aside(rejected_df.withColumn("accepted", F.lit(False)))
            if accepted_dir.exists():
                accepted_dir.move_to(StagingFolder(self.folder))
            else:
                accepted_dir = self._drafted(empty_dataframe(spark, self.schema))
            staging_dir.remove()
        return accepted_dir

    def _publish(self, batch_id: int, staging_dir: StagingFolder) -> None:
        self._batches.publish(batch_id, staging_dir)
        log.info("published batch %d of %s", batch_id, self.folder)
        self.prune()

    def _writer(self, df: DataFrame, size: BatchSize | None = None) -> DataFrameWriter:
        writer = df.write.format(self._format).options(**FORMAT_OPTIONS[self._format])
        return (
            writer.option("maxRecordsPerFile", size.rows_per_file(self._file_bytes))
            if size
            else writer
        )
