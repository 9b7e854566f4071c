"""Helpers for building small test tables. All payments, cards and messages in the tests are synthetic."""

import json
import uuid
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipelake.schemas import RECORD, SILVER
from swipelake.session import ROWS_PER_TASK
from swipelake.sources.tables import TABLES

# Force the large-input code paths, even for a few rows.
LARGE_INPUT_CONF = {ROWS_PER_TASK: "12", "spark.sql.autoBroadcastJoinThreshold": "-1"}

# Force the code paths for input that spans many tasks but whose aggregates are still small enough to broadcast.
MEDIUM_INPUT_CONF = {ROWS_PER_TASK: "12"}


def utc_time(time: str) -> datetime:
    """Parse a UTC timestamp, defaulting the date to 2025-01-01."""
    return datetime.fromisoformat(time if "-" in time else f"2025-01-01 {time}")


def make_message(
    time: str = "10:00:00",
    card_id: str | None = "a",
    amount: float | None = 1.0,
    **fields,
) -> str:
    """Build a JSON payment message that by default is valid and has a unique transaction ID."""
    payment = {
        "txn_id": uuid.uuid4().hex,
        "event_ts": f"{utc_time(time).isoformat()}Z",
        "card_id": card_id,
        "amount": amount,
    }
    return json.dumps(payment | fields)


def make_record(
    value: str | bytes | None, offset: int = 0, arrival: str = "10:00:00", **columns
) -> dict:
    value = value.encode() if isinstance(value, str) else value
    position = {"topic": "transactions", "partition": 0, "offset": offset}
    return {"value": value, "timestamp": utc_time(arrival)} | position | columns


def make_payment(txn_id: str, time: str = "10:00:00", **columns) -> dict:
    """Build a silver row whose Kafka timestamp equals its event time."""
    defaults = {
        "card_id": "a",
        "merchant": "shop",
        "currency": "USD",
        "status": "APPROVED",
        "amount": 1.0,
    }
    return (
        {
            "txn_id": txn_id,
            "json_str": txn_id,
            "kafka_ts": utc_time(time),
            "event_time": utc_time(time),
        }
        | defaults
        | columns
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_silver(spark: SparkSession, *payments: dict) -> DataFrame:
    return make_df(spark, SILVER, payments)


def append_to_table(
    data_dir: Path, table_name: str, rows: Iterable[dict | tuple]
) -> str:
    """Append rows to an input table as one Parquet file and return the data directory."""
    _add_file(data_dir / f"{table_name}.parquet", TABLES[table_name], rows)
    return str(data_dir)


class Topic:
    """A file-backed topic under `data_dir` that assigns increasing offsets to sent messages."""

    def __init__(self, data_dir: Path):
        self.data_dir = str(data_dir)
        self.path = data_dir / "topic_records.parquet"
        self.path.mkdir(parents=True)
        self._sent = 0

    def send(self, *values: str | bytes | None, **columns) -> None:
        offsets = range(self._sent, self._sent + len(values))
        self.add(
            make_record(value, offset, **columns)
            for value, offset in zip(values, offsets)
        )
        self._sent += len(values)

    def add(self, records: Iterable[dict]) -> None:
        _add_file(self.path, RECORD, records)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    """Temporarily apply Spark settings. They are unset on exit, so only use keys the test session leaves unset."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _add_file(
    directory: Path, schema: StructType, rows: Iterable[dict | tuple]
) -> None:
    """Write a Parquet file atomically via a hidden temporary file, since a stream may be watching the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    filename = f"part-{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(schema, rows), directory / f"_{filename}")
    (directory / f"_{filename}").rename(directory / filename)
