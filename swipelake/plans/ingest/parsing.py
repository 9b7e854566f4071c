"""Standalone jobs for inspecting how messages and event timestamps are parsed."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.functions.times import event_time
from swipelake.operators.messages import parse
from swipelake.schemas import PAYMENT, POSITION_COLUMNS
from swipelake.sources.tables import read_table


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's topic, partition and offset, its 13 parsed fields, and its `accepted` flag."""
    return parse(read_table(spark, data_dir, "topic_records")).select(
        *POSITION_COLUMNS, *PAYMENT.names, "accepted"
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each outgoing payment's `event_ts` into a UTC timestamp, or null if it is unparseable."""
    payments = read_table(spark, data_dir, "outgoing_payments")
    return payments.select(
        "txn_id", "event_ts", event_time("event_ts").alias("event_time")
    )
