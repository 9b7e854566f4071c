"""Read a CSV mirror as a typed DataFrame, or restore one from an archive."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from swipelake.folders import Folder
from swipelake.schemas import PAYMENT
from swipelake.session import shuffle_parallelism
from swipelake.sizes import max_partition_bytes, count_input_files
from swipelake.sources.files import read_files

_STRING_SCHEMA = StructType([StructField(name, StringType()) for name in PAYMENT.names])

# A plain cast would also accept Java numeric literals such as 12f and 0x1p3.
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# Spark's 4 MB file open cost creates many tasks for small files. Up to this size, task overhead outweighs parsing.
_SMALL_FILE_BYTES = 128 << 10

# By default the CSV parser allocates a million-character buffer for every file, however small.
_READ_OPTIONS = {
    "ignoreMissingFiles": "true",
    "recursiveFileLookup": "true",
    "inputBufferSize": str(16 << 10),
}


def read_mirror(folder: Folder) -> DataFrame:
    """Read the CSV files under `folder`, returning `file_name` and the 13 payment fields for each record.

    Fields are mapped by position. Missing fields and non-decimal numbers become null, and extra fields
    are ignored. Files deleted by retention during the read are skipped.
    """
    paths = [folder.path] if folder.exists() else []
    raw_df = read_files(folder.spark, paths, _STRING_SCHEMA, "csv", **_READ_OPTIONS)
    partition_value = F.nullif(
        F.regexp_extract("_metadata.file_path", r"/file_name=([^/]+)/[^/]+\z", 1),
        F.lit(""),
    )
    # Partition values are percent-encoded twice: once on disk, and again in the file URI.
    file_name = F.coalesce(
        _percent_decode(_percent_decode(partition_value)),
        _percent_decode(F.col("_metadata.file_name")),
    )
    columns = [file_name.alias("file_name"), *map(_cast_field, PAYMENT)]
    # Each scan opens only the files matching its filter. Coalescing large files would pile them into a few tasks.
    is_small = F.col("_metadata.file_size") <= _SMALL_FILE_BYTES
    small_files_df, large_files_df = (
        raw_df.filter(condition).select(*columns) for condition in (is_small, ~is_small)
    )
    return large_files_df.union(small_files_df.coalesce(_small_file_task_count(raw_df)))


def restore_mirror(archive_df: DataFrame, folder: Folder) -> None:
    """Restore archived mirror files from rows of `file_name` and `csv_text` into a new folder.

    Spark generates its own output file names, so each file is written to a `file_name=NAME` subfolder.
    """
    # Strip the trailing newline, since the text writer appends its own.
    contents_df = archive_df.select(
        "file_name", F.regexp_replace("csv_text", r"\n\z", "")
    )
    repartitioned_df = contents_df.repartition(
        shuffle_parallelism(folder.spark), "file_name"
    )
    repartitioned_df.write.partitionBy("file_name").text(folder.path, lineSep="\n")


def _small_file_task_count(df: DataFrame) -> int:
    """Return a task count that uses all cores and limits each task to about one input split of small files."""
    num_splits = math.ceil(
        count_input_files(df) * _SMALL_FILE_BYTES / max_partition_bytes(df)
    )
    return max(num_splits, df.sparkSession.sparkContext.defaultParallelism)


def _cast_field(field: StructField) -> Column:
    raw_col = F.col(field.name)
    if field.dataType == StringType():
        return raw_col
    return F.when(raw_col.rlike(_DECIMAL_PATTERN), raw_col.cast(field.dataType)).alias(
        field.name
    )


def _percent_decode(encoded: Column) -> Column:
    """Decode percent-encoded text. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
