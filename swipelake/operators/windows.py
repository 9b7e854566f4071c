"""Event-time windows and gold-layer aggregates.

Batch queries return every window. Streaming queries emit each window once, when the maximum event
time across all keys has passed the window's end by the allowed lateness, and then evict its state.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.functions.payments import all_not_null
from swipelake.functions.times import (
    DAY,
    MINUTE,
    to_interval_string,
    to_micros,
    period_start,
    shift_time,
)
from swipelake.operators.messages import (
    PAYMENT_FORMAT,
    MessageFormat,
    parse_timestamped_payments,
)
from swipelake.schemas import SILVER

ALLOWED_LATENESS = 5 * MINUTE

# Exactly 2,000 years, enough to shift any four-digit year past the Unix epoch.
_WATERMARK_SHIFT_MICROS = to_micros(730_485 * DAY)


@dataclass(frozen=True)
class Windows:
    """Configuration for epoch-aligned windows per key. Null keys are grouped like any other value.

    Attributes:
        every: the slide interval for sliding windows. Defaults to tumbling windows.
    """

    keys: tuple[str, ...] = ("card_id",)
    length: timedelta = MINUTE
    lateness: timedelta = ALLOWED_LATENESS
    every: timedelta | None = None

    def __post_init__(self):
        if not timedelta(0) < self.step <= self.length or self.lateness < timedelta(0):
            raise ValueError(
                "windows need a positive length, no gaps between them and a lateness of at least zero"
            )

    @property
    def step(self) -> timedelta:
        return self.length if self.every is None else self.every

    def start(self) -> Column:
        """Return the start of the latest window containing the row's `event_time`."""
        return period_start("event_time", self.step)

    def end(self) -> Column:
        """Return the exclusive end of the latest window containing the row's `event_time`."""
        return shift_time(self.start(), self.length)

    def is_closed_by(self, watermark: Column) -> Column:
        """Return whether a stream at `watermark` has emitted the window beginning at the row's `window_start`."""
        end = (
            F.unix_micros("window_start")
            + to_micros(self.length)
            + _watermark_shift_micros(self, F.col("window_start"))
        )
        return end <= F.unix_micros(watermark)


CARD_MINUTE_WINDOWS = Windows()


def aggregate_by_window(
    df: DataFrame,
    config: Windows,
    measures: Sequence[Column],
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows with a non-null `event_time`, returning the keys, `window_start`, `window_end` and measures.

    With `distinct_on`, rows are first deduplicated on those columns within each key and window, and the
    measures can reference only those columns. This uses a separate aggregation rather than
    `dropDuplicates`, which in a streaming query would shuffle every duplicate of a row to the same task.
    """
    df = df.filter(all_not_null("event_time")).withColumn(
        "_ahead", _watermark_shift_micros(config, config.start())
    )
    df = with_watermark_column(df, "_clock", config.lateness, F.col("_ahead"))
    df = df.withColumn(
        "_window",
        F.window(
            "_clock", to_interval_string(config.length), to_interval_string(config.step)
        ),
    )
    group_columns = [*config.keys, "_window", "_ahead"]
    if distinct_on:
        df = df.groupBy(*group_columns, *distinct_on).agg(F.count("*").alias("_copies"))
    aggregated = df.groupBy(*group_columns).agg(*measures)
    bounds = (
        F.timestamp_micros(F.unix_micros(f"_window.{bound}") - F.col("_ahead")).alias(
            f"window_{bound}"
        )
        for bound in ("start", "end")
    )
    return aggregated.select(
        *config.keys, *bounds, *aggregated.columns[len(group_columns) :]
    )


def with_watermark_column(
    df: DataFrame,
    name: str,
    lateness: timedelta,
    shift_micros: Column | int = _WATERMARK_SHIFT_MICROS,
) -> DataFrame:
    """Add column `name` with `event_time` shifted forward by `shift_micros`, and define the watermark on it.

    A stream's initial watermark is the Unix epoch, so without the shift, pre-epoch rows would always be late.
    """
    shifted_time = F.timestamp_micros(F.unix_micros("event_time") + shift_micros)
    return df.withColumn(name, shifted_time).withWatermark(
        name, to_interval_string(lateness)
    )


def _watermark_shift_micros(config: Windows, window_start: Column) -> Column:
    """Return the event-time shift for the window at `window_start`, in microseconds aligned to the slide interval.

    Sliding windows overlap, so all rows need the same shift. For tumbling windows, only pre-epoch rows are
    shifted, into the first window after the epoch, so the watermark that Spark reports stays accurate.
    """
    if config.step < config.length:
        return F.lit(
            _WATERMARK_SHIFT_MICROS - _WATERMARK_SHIFT_MICROS % to_micros(config.step)
        )
    return F.greatest(-F.unix_micros(window_start), F.lit(0))


def amount_measures() -> list[Column]:
    """Return the gold aggregates. Rows with a null amount are counted but excluded from the average."""
    return [
        F.count("*").alias("txn_count"),
        F.sum("amount").alias("sum_amount"),
        F.avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
    ]


def mergeable_measures() -> list[Column]:
    """Return the gold aggregates, plus the non-null count that `merged_measures` needs to combine averages."""
    return [*amount_measures(), F.count("amount").alias("amount_count")]


def merged_measures() -> list[Column]:
    """Return aggregates that merge partial results from `mergeable_measures` into a single group's measures."""
    return [
        F.sum("txn_count").alias("txn_count"),
        F.sum("sum_amount").alias("sum_amount"),
        F.try_divide(F.sum("sum_amount"), F.sum("amount_count")).alias("avg_amount"),
        F.max("max_amount").alias("max_amount"),
        F.sum("amount_count").alias("amount_count"),
    ]


def to_gold(
    records: DataFrame,
    config: Windows = CARD_MINUTE_WINDOWS,
    message_format: MessageFormat = PAYMENT_FORMAT,
) -> DataFrame:
    """Compute the count and the sum, average and maximum amount per key and window from Kafka, bronze or silver rows.

    Messages are not deduplicated. Currencies and statuses are aggregated together unless they are grouping keys.
    """
    is_parsed = records.columns == SILVER.names
    payments = (
        records
        if is_parsed
        else parse_timestamped_payments(
            records, *config.keys, "amount", message_format=message_format
        )
    )
    return aggregate_by_window(payments, config, amount_measures())
