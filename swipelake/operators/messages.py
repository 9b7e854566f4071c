"""Conversions between Kafka records and the rows of each layer, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipelake.functions.json import parse_complete_object
from swipelake.functions.payments import all_not_null
from swipelake.functions.times import event_time
from swipelake.schemas import PAYMENT, POSITION_COLUMNS, SILVER


@dataclass(frozen=True)
class MessageFormat:
    """Parsing and validation rules for messages.

    Attributes:
        schema: the top-level JSON fields to parse, matched by exact name.
        required: the fields that must not be null. Nothing else is validated, and empty strings are allowed.
        stand_ins: maps a field to the fallback field in `schema` that is used when it is null.
        time_patterns: datetime patterns for `event_ts` formats other than ISO-8601.
    """

    schema: StructType = PAYMENT
    required: tuple[str, ...] = ("txn_id", "event_ts")
    stand_ins: Mapping[str, str] = field(default_factory=dict)
    time_patterns: tuple[str, ...] = ()

    def __post_init__(self):
        unknown = self._needed() - set(self.schema.names)
        if unknown:
            raise ValueError(f"not in the message schema: {', '.join(sorted(unknown))}")

    def narrowed(self, *fields: str) -> MessageFormat:
        """Return a copy with the schema pruned to `fields` plus those needed for parsing and validation."""
        selected = self._needed() | set(fields)
        return replace(
            self,
            schema=StructType(
                [column for column in self.schema if column.name in selected]
            ),
        )

    def _needed(self) -> set[str]:
        return {"event_ts", *self.required, *self.stand_ins, *self.stand_ins.values()}


PAYMENT_FORMAT = MessageFormat()


def parse(rows: DataFrame, message_format: MessageFormat = PAYMENT_FORMAT) -> DataFrame:
    """Parse the JSON `value` of Kafka records or bronze rows, adding its fields, `event_time` and an `accepted` flag.

    Malformed messages never fail the job: a mistyped number becomes null, as does every field of a message
    that doesn't begin with a complete JSON object.
    """
    # The generator ensures the JSON is parsed once. A plain column would be re-evaluated by each filter.
    parsed = rows.select(
        "*",
        F.inline(
            parse_complete_object(F.col("value").cast("string"), message_format.schema)
        ),
    )
    for name, fallback in message_format.stand_ins.items():
        parsed = parsed.withColumn(name, F.coalesce(name, fallback))
    timestamp = event_time("event_ts", message_format.time_patterns)
    return parsed.withColumns(
        {"event_time": timestamp, "accepted": all_not_null(*message_format.required)}
    )


def parse_valid_payments(
    records: DataFrame, *fields: str, message_format: MessageFormat = PAYMENT_FORMAT
) -> DataFrame:
    """Return the valid Kafka records or bronze rows, with the given payment fields and `event_time` added."""
    return parse(records, message_format.narrowed(*fields)).filter("accepted")


def parse_timestamped_payments(
    records: DataFrame, *fields: str, message_format: MessageFormat = PAYMENT_FORMAT
) -> DataFrame:
    """Like `parse_valid_payments`, but also drop rows whose event time cannot be parsed."""
    payments = parse_valid_payments(records, *fields, message_format=message_format)
    # As in `parse`, the generator prevents the filter from parsing the timestamp again.
    return payments.withColumn("event_time", F.explode(F.array("event_time"))).filter(
        all_not_null("event_time")
    )


def to_bronze(records: DataFrame) -> DataFrame:
    """Decode each record as UTF-8, keeping its Kafka timestamp and position. Invalid bytes become U+FFFD."""
    return records.select(
        *(
            F.make_valid_utf8(F.col(name).cast("string")).alias(name)
            for name in ("key", "value")
        ),
        F.col("timestamp").alias("kafka_ts"),
        *POSITION_COLUMNS,
    )


def to_quarantine(parsed: DataFrame) -> DataFrame:
    """Select the rejected messages from parsed bronze rows, with their payloads unchanged."""
    return parsed.filter(~F.col("accepted")).select(
        F.col("value").alias("bad_json"), F.col("kafka_ts").alias("bad_ingest_ts")
    )


def to_silver(parsed: DataFrame, with_rejects: bool = False) -> DataFrame:
    """Select the valid payments from parsed bronze rows, with typed fields, raw JSON and event time.

    `with_rejects` also keeps rejected rows and the `accepted` flag, so the writer can route them separately.
    """
    df = parsed.withColumnRenamed("value", "json_str")
    return (
        df.select(*SILVER.names, "accepted")
        if with_rejects
        else df.filter("accepted").select(*SILVER.names)
    )


def to_mirror(parsed: DataFrame) -> DataFrame:
    """Select the original payment fields from valid parsed rows, without broker metadata."""
    return parsed.filter("accepted").select(*PAYMENT.names)


def to_messages(payments: DataFrame, key: str = "card_id") -> DataFrame:
    """Serialize each payment to a Kafka record with a UTF-8 `key` and JSON `value`, without validation."""
    message = F.to_json(F.struct(*PAYMENT.names), {"ignoreNullFields": "false"})
    return payments.select(
        F.col(key).cast("binary").alias("key"), message.cast("binary").alias("value")
    )
