"""Readers for the input tables, each stored as a Parquet file or directory named NAME.parquet in a data directory.

The pipeline's output directory can also be used as a data directory: missing tables fall back to the
corresponding layer, and topic records fall back to bronze.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake import schemas
from swipelake.batches import BatchStore
from swipelake.folders import Folder
from swipelake.sources.files import read_files, stream_files

TABLES = {
    "topic_records": schemas.RECORD,
    "bronze_archive": schemas.BRONZE,
    "silver_history": schemas.SILVER,
    "quarantine_archive": schemas.QUARANTINE,
    "outgoing_payments": schemas.PAYMENT,
    "mirror_files": schemas.MIRROR_FILE,
    "mirror_archive": schemas.MIRROR_FILE,
    "gold_history": schemas.GOLD,
    "fx_rates": schemas.FX_RATE,
}

_LAYERS = {
    "bronze_archive": "bronze",
    "silver_history": "silver",
    "quarantine_archive": "quarantine",
    "gold_history": "gold",
}


def table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return a table's storage location, falling back to its pipeline layer if the table is missing."""
    data_root = Folder(spark, data_dir)
    table_location = data_root / f"{name}.parquet"
    if (
        name in _LAYERS
        and not table_location.exists()
        and (data_root / _LAYERS[name]).exists()
    ):
        return data_root / _LAYERS[name]
    return table_location


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table. For a layer that has been rebuilt, return the rebuilt rows."""
    if _is_stored_as_bronze(spark, data_dir, name):
        return _as_records(read_table(spark, data_dir, "bronze_archive"))
    folder = table_folder(spark, data_dir, name)
    schema = TABLES[name]
    if batches := BatchStore(folder).current():
        return read_files(
            spark,
            [batch.path for batch in batches.values()],
            schema,
            recursiveFileLookup="true",
        )
    return read_files(spark, [folder.path], schema).select(*schema.names)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. Existing files form the first micro-batch, and new files follow in later ones."""
    if _is_stored_as_bronze(spark, data_dir, name):
        return _as_records(stream_table(spark, data_dir, "bronze_archive"))
    return stream_files(table_folder(spark, data_dir, name), TABLES[name])


def _is_stored_as_bronze(spark: SparkSession, data_dir: str, name: str) -> bool:
    data_root = Folder(spark, data_dir)
    return (
        name == "topic_records"
        and (data_root / "bronze").exists()
        and not table_folder(spark, data_dir, name).exists()
    )


def _as_records(bronze_df: DataFrame) -> DataFrame:
    binary_cols = (F.col(name).cast("binary") for name in ("key", "value"))
    return bronze_df.select(
        *binary_cols, *schemas.POSITION_COLUMNS, F.col("kafka_ts").alias("timestamp")
    )
