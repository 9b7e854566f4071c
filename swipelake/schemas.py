"""Explicit schemas for messages, layers and stored tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_NUMBER = DoubleType()
_TIME = TimestampType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType(schema.fields + _build_schema(**column_types).fields)


# A Kafka record, as returned by Spark's Kafka source.
RECORD = _build_schema(
    key=BinaryType(),
    value=BinaryType(),
    topic=_TEXT,
    partition=IntegerType(),
    offset=LongType(),
    timestamp=_TIME,
)

# The columns that identify a topic partition and a single record, respectively.
PARTITION_COLUMNS = ("topic", "partition")
POSITION_COLUMNS = (*PARTITION_COLUMNS, "offset")

# The 13 fields of a payment message, in the order used by producers and the CSV mirror.
PAYMENT = _build_schema(
    txn_id=_TEXT,
    event_ts=_TEXT,
    user_id=_TEXT,
    card_id=_TEXT,
    merchant=_TEXT,
    category=_TEXT,
    amount=_NUMBER,
    currency=_TEXT,
    status=_TEXT,
    city=_TEXT,
    country=_TEXT,
    lat=_NUMBER,
    lon=_NUMBER,
)

BRONZE = _build_schema(
    key=_TEXT,
    value=_TEXT,
    kafka_ts=_TIME,
    topic=_TEXT,
    partition=IntegerType(),
    offset=LongType(),
)

QUARANTINE = _build_schema(bad_json=_TEXT, bad_ingest_ts=_TIME)

SILVER = extend_schema(
    StructType([field for field in PAYMENT if field.name != "event_ts"]),
    kafka_ts=_TIME,
    json_str=_TEXT,
    event_time=_TIME,
)

GOLD = _build_schema(
    card_id=_TEXT,
    window_start=_TIME,
    window_end=_TIME,
    txn_count=LongType(),
    sum_amount=_NUMBER,
    avg_amount=_NUMBER,
    max_amount=_NUMBER,
)

MIRROR_FILE = _build_schema(file_name=_TEXT, modified_at=_TIME, csv_text=_TEXT)

FX_RATE = _build_schema(currency=_TEXT, valid_from=_TIME, usd_rate=_NUMBER)
