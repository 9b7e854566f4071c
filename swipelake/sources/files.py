"""Read folders of Parquet or CSV files with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipelake.folders import Folder
from swipelake.session import with_defaults

# Per-format options shared by readers and writers. CSV uses a header, LF line endings and
# backslash-escaped quotes. The CSV writer trims whitespace, and the reader parses empty
# strings as null.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": "\\",
        "encoding": "UTF-8",
    },
}


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
    **options: str
) -> DataFrame:
    """Read the files under `paths`, returning an empty DataFrame if there are none."""
    reader = spark.read.format(file_format).schema(schema)
    if paths:
        reader = reader.options(**FORMAT_OPTIONS[file_format], **options)
    # Cap listing parallelism: given many folders, Spark defaults to one task per folder, however small.
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    with with_defaults(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    ):
        return reader.load(list(paths))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return read_files(spark, [], schema)


def stream_files(folder: Folder, schema: StructType, **options: str) -> DataFrame:
    """Stream existing and new Parquet files from `folder` and its subfolders."""
    reader = folder.spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(folder.path)
