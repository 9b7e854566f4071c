"""Streaming pipeline that reads a topic of payment messages and writes five output layers.

    records ─┬─ bronze ── parse ─┬─ rejected ── quarantine
             │                   └─ accepted ─┬─ silver
             │                                └─ raw_csv
             └─ parse ── closed windows ── gold

One query writes the four row-level layers, so a batch ID covers the same input records in each. Gold is the
only stateful layer and runs as a separate query. It reads the topic rather than silver, so retention can
never delete rows before gold has processed them.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from swipelake import schemas
from swipelake.folders import Folder
from swipelake.operators import messages
from swipelake.operators.messages import PAYMENT_FORMAT, MessageFormat
from swipelake.operators.windows import CARD_MINUTE_WINDOWS, Windows, to_gold
from swipelake.sinks.layer import Layer
from swipelake.sinks.sizing import (
    FILE_BYTES,
    batch_size_agg,
    measure_batch,
    measure_batch_parts,
    estimate_row_bytes,
)
from swipelake.sizes import stored_bytes
from swipelake.sources.files import empty_dataframe
from swipelake.sources.topics import Subscription, subscribe
from swipelake.streaming.deliveries import Inbox, with_capped_delivery
from swipelake.streaming.queries import (
    CHECKPOINT_DIR,
    ForeachBatchSink,
    Query,
    last_committed,
    run,
)
from swipelake.workspace import staged

log = logging.getLogger(__name__)

LAYERS = ("bronze", "quarantine", "silver", "gold", "raw_csv")
TRIGGER = "30 seconds"
KEEP_BATCHES = 48
PREVIEW_ROWS = 10

_PARSED_LAYER_TRANSFORMS = {
    "quarantine": messages.to_quarantine,
    "silver": messages.to_silver,
    "raw_csv": messages.to_mirror,
}

type Snapshot = Mapping[str, set[str]]


@dataclass(frozen=True)
class PipelineSettings:
    """Configuration for a pipeline run.

    Attributes:
        output: the root directory for the output layers.
        trigger: the processing-time trigger interval, or None to process all available data and stop.
        keep_batches: the number of batches to retain per layer, or None to retain all.
        checkpoints: the checkpoint directory for progress and window state; defaults to `_chk` under `output`.
        preview: whether to print a few accepted payments from each batch.
        file_bytes: the approximate maximum uncompressed size of each output file.
        stop_when_idle: whether a run with a trigger interval stops once a trigger finds no new data.
    """

    output: str
    subscription: Subscription = Subscription()
    trigger: str | None = TRIGGER
    keep_batches: int | None = KEEP_BATCHES
    checkpoints: str | None = None
    preview: bool = False
    layers: tuple[str, ...] = LAYERS
    message_format: MessageFormat = PAYMENT_FORMAT
    windows: Windows = CARD_MINUTE_WINDOWS
    file_bytes: int = FILE_BYTES
    stop_when_idle: bool = False

    def __post_init__(self):
        if not self.layers or not set(self.layers) <= set(LAYERS):
            raise ValueError(f"layers must be some of {', '.join(LAYERS)}")


class Pipeline:
    """Manages the layers under an output directory and the streaming job that writes them."""

    def __init__(self, spark: SparkSession, settings: PipelineSettings):
        self._spark = spark
        self._settings = settings
        root = Folder(spark, settings.output)
        self._checkpoints = (
            Folder(spark, settings.checkpoints)
            if settings.checkpoints
            else root / CHECKPOINT_DIR
        )
        self.layers = {name: self._layer(root, name) for name in settings.layers}

    def run(self) -> None:
        """Run the job, resuming from the checkpoint if one exists. Stop as soon as any sink fails."""
        for layer in self.layers.values():
            if expired := layer.expired():
                log.warning(
                    "%s holds %d expired folders of earlier runs",
                    layer.folder,
                    len(expired),
                )
        run(
            *self.queries(),
            trigger=self._settings.trigger,
            stop_when_idle=self._settings.stop_when_idle,
        )

    def replay(self) -> None:
        """Rebuild silver, quarantine and gold in place from bronze, once the job has caught up and stopped.

        Gold is recomputed for windows the stream has closed, including late data. Open windows remain in
        the checkpoint, so the job can resume afterwards. Bronze and the CSV mirror are unchanged.

        Bronze is parsed once: the silver write routes rejects to quarantine, and gold is aggregated from the new silver.
        """
        if self._settings.keep_batches or "bronze" not in self.layers:
            raise ValueError(
                "a replay needs a bronze layer from which retention removes nothing"
            )
        bronze = self.layers["bronze"]
        message_format = self._settings.message_format
        if not bronze.has_batches():
            return
        last_batch_id = bronze.batch_ids()[-1]
        silver = self.layers.get("silver")
        quarantine = self.layers.get("quarantine")
        if silver and quarantine:
            rows = _build_layer_rows(
                "silver", bronze.read(), message_format, with_rejects=True
            )
            silver.replace(
                rows,
                last_batch_id,
                set_aside=lambda rejected_df: quarantine.replace(
                    _rejects_to_quarantine(rejected_df), last_batch_id
                ),
            )
        else:
            for name in self.layers.keys() & {"quarantine", "silver"}:
                self.layers[name].replace(
                    _build_layer_rows(name, bronze.read(), message_format),
                    last_batch_id,
                )
        if "gold" in self.layers and (
            last_commit := last_committed(self._checkpoints / "gold")
        ):
            is_closed = self._settings.windows.is_closed_by(
                F.timestamp_millis(F.lit(last_commit.watermark_millis))
            )
            payments_df = (
                silver.read([last_batch_id])
                if silver and self._silver_suffices_for_gold()
                else bronze.read()
            )
            self.layers["gold"].replace(
                self._gold(payments_df).filter(is_closed), through=last_commit.batch_id
            )

    def queries(self) -> list[Query]:
        """Subscribe to the topic and build the job's queries without starting them."""
        subscription = self._settings.subscription
        records = subscribe(self._spark, subscription, self._checkpoints)
        if not (subscription.folder and subscription.max_records_per_batch):
            return self._queries_on(records)
        inbox = Inbox(self._checkpoints)
        assign_delivery = partial(
            with_capped_delivery, cap=subscription.max_records_per_batch
        )
        return [
            inbox.feeder(records, assign_delivery, self._queries_on(inbox.stream()))
        ]

    def batch_ids(self) -> dict[str, set[int]]:
        """Return the batch IDs stored in each layer."""
        return {name: set(layer.batch_ids()) for name, layer in self.layers.items()}

    def snapshot(self) -> Snapshot:
        """Return the locations currently visible to readers of each layer."""
        return {name: layer.snapshot() for name, layer in self.layers.items()}

    def totals(
        self,
        batch_ids: Mapping[str, set[int]] | None = None,
        stages: Sequence[Snapshot] = (),
    ) -> DataFrame:
        """Read each layer and return its row count, source record count and total amount.

        `batch_ids` restricts each layer to the given batches. If `stages` is given instead, each snapshot is
        aggregated as a separate `stage`, numbered from 1. Batches shared between snapshots are read once.
        """
        if stages:
            snapshot_data = {
                name: layer.read_snapshots([snapshot[name] for snapshot in stages])
                for name, layer in self.layers.items()
            }
            totals_dfs = (
                _layer_totals(name, rows, stage_filters)
                for name, (rows, stage_filters) in snapshot_data.items()
            )
        else:
            batch_ids = batch_ids or self.batch_ids()
            totals_dfs = (
                _layer_totals(name, layer.read(batch_ids[name]))
                for name, layer in self.layers.items()
            )
        return reduce(DataFrame.union, totals_dfs)

    def _queries_on(self, records: DataFrame) -> list[Query]:
        queries = []
        if row_layers := {
            name: layer for name, layer in self.layers.items() if name != "gold"
        }:
            sink = _MultiLayerSink(
                row_layers, self._settings.message_format, self._checkpoints
            )
            queries.append(Query(records, sink, self._checkpoints / "rows"))
        if "gold" in self.layers:
            queries.append(
                Query(
                    self._gold(records), self.layers["gold"], self._checkpoints / "gold"
                )
            )
        if self._settings.preview:
            preview_df = to_preview(records, self._settings.message_format)
            queries.append(print_batches(preview_df, self._checkpoints / "preview"))
        return queries

    def _gold(self, records: DataFrame) -> DataFrame:
        return to_gold(records, self._settings.windows, self._settings.message_format)

    def _silver_suffices_for_gold(self) -> bool:
        """Check that silver has the columns gold needs. It omits some possible keys, such as the Kafka partition."""
        silver_columns = {
            field.name
            for field in self._settings.message_format.schema
            if field in schemas.SILVER.fields
        }
        return silver_columns >= {*self._settings.windows.keys, "amount"}

    def _layer(self, root: Folder, name: str) -> Layer:
        static_schemas = {
            "bronze": schemas.BRONZE,
            "quarantine": schemas.QUARANTINE,
            "silver": schemas.SILVER,
            "raw_csv": schemas.PAYMENT,
        }
        schema = (
            self._gold(empty_dataframe(self._spark, schemas.RECORD)).schema
            if name == "gold"
            else static_schemas[name]
        )
        file_format = "csv" if name == "raw_csv" else "parquet"
        return Layer(
            root / name,
            schema,
            file_format,
            self._settings.keep_batches,
            self._settings.file_bytes,
        )


@dataclass(frozen=True)
class _MultiLayerSink:
    """A sink that writes each micro-batch to multiple layers concurrently.

    Regardless of size, a batch is fetched from Kafka once, parsed once and never cached in memory. A layer's rows
    are shuffled only when it selects a small fraction of a large batch, as silver does when most rows are rejected.
    """

    layers: Mapping[str, Layer]
    message_format: MessageFormat
    staging: Folder

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if len(self.layers) == 1 and stored_bytes(rows) is not None:
            self._write_only_layer(rows, batch_id)
        else:
            self._write_from_stage(messages.to_bronze(rows), batch_id)

    def has_batches(self) -> bool:
        return any(layer.has_batches() for layer in self.layers.values())

    def _write_from_stage(self, bronze: DataFrame, batch_id: int) -> None:
        """Stage the parsed batch and write each layer from it, reading only the columns that layer needs."""
        parsed_df = (
            messages.parse(bronze, self.message_format)
            if self.layers.keys() & _PARSED_LAYER_TRANSFORMS
            else bronze
        )
        is_accepted = F.col("accepted")
        layer_filters = {
            "bronze": F.lit(True),
            "quarantine": ~is_accepted,
            "silver": is_accepted,
            "raw_csv": is_accepted,
        }
        size_aggs = [
            batch_size_agg(F.col("_bytes"), layer_filters[name]).alias(name)
            for name in self.layers
        ]
        observation = Observation()

        def write_quarantine(rejected_df: DataFrame) -> None:
            self.layers["quarantine"].write_batch(
                _rejects_to_quarantine(rejected_df),
                batch_id,
                sizes["quarantine"].within(rejected_df),
            )

        def write_layer(name: str) -> None:
            layer = self.layers[name]
            size = sizes[name].within(staged_df)
            if quarantine_via_silver and name == "silver":
                layer.write_batch(
                    messages.to_silver(staged_df, with_rejects=True),
                    batch_id,
                    size,
                    set_aside=write_quarantine,
                )
            elif not (quarantine_via_silver and name == "quarantine"):
                layer.write_batch(
                    (
                        _PARSED_LAYER_TRANSFORMS[name](staged_df)
                        if name in _PARSED_LAYER_TRANSFORMS
                        else staged_df
                    ),
                    batch_id,
                    size,
                )

        with staged(
            parsed_df.withColumn("_bytes", estimate_row_bytes(bronze)).observe(
                observation, *size_aggs
            ),
            self.staging,
        ) as staged_df:
            sizes = dict(
                zip(self.layers, measure_batch_parts(staged_df, size_aggs, observation))
            )
            # The silver write already scans every rejected row, so it can save quarantine a full scan of the batch.
            has_silver_and_quarantine = sizes.keys() >= {"quarantine", "silver"}
            quarantine_via_silver = (
                has_silver_and_quarantine
                and 0 < sizes["quarantine"].bytes < sizes["silver"].bytes
            )
            self._for_each_layer(staged_df.sparkSession, write_layer)

    def _write_only_layer(self, records: DataFrame, batch_id: int) -> None:
        """Write a single layer without staging: file input can be sized in place, and no other layer reuses the parse."""
        ((name, layer),) = self.layers.items()
        rows = _build_layer_rows(name, messages.to_bronze(records), self.message_format)
        if name == "quarantine":
            layer.write_batch(rows, batch_id)
        else:
            # The source files may also contain records before the start offsets.
            layer.write_through(
                rows,
                batch_id,
                measure_batch(records, estimate_row_bytes(records)).within(records),
            )

    def _for_each_layer(
        self, spark: SparkSession, write: Callable[[str], None]
    ) -> None:
        with ThreadPoolExecutor(len(self.layers)) as pool:
            # Each thread needs its own copy of the query's local properties so that stopping the query cancels its jobs.
            futures = [
                pool.submit(inheritable_thread_target(spark)(write), name)
                for name in self.layers
            ]
        for future in futures:
            future.result()


def to_preview(
    records: DataFrame, message_format: MessageFormat = PAYMENT_FORMAT
) -> DataFrame:
    """Return accepted payments with a compact set of columns for console output."""
    fields = ("card_id", "amount", "merchant", "status")
    return messages.parse_valid_payments(
        records, *fields, message_format=message_format
    ).select("event_time", *fields)


def print_batches(stream_df: DataFrame, checkpoint: Folder) -> Query:
    """Build a query that prints a few rows per batch. Spark's console sink would collect the entire batch first."""
    preview_sink = ForeachBatchSink(
        lambda rows, _: rows.show(PREVIEW_ROWS, truncate=False)
    )
    return Query(stream_df, preview_sink, checkpoint)


def _build_layer_rows(
    name: str, bronze: DataFrame, message_format: MessageFormat, **options: bool
) -> DataFrame:
    """Transform bronze rows for one row-level layer, parsing only the fields that layer needs."""
    if name == "bronze":
        return bronze
    parse_format = message_format.narrowed() if name == "quarantine" else message_format
    return _PARSED_LAYER_TRANSFORMS[name](
        messages.parse(bronze, parse_format), **options
    )


def _rejects_to_quarantine(rejected_df: DataFrame) -> DataFrame:
    """Convert the rejected rows from a silver write to the quarantine schema."""
    return messages.to_quarantine(rejected_df.withColumnRenamed("json_str", "value"))


def _layer_totals(
    name: str, rows: DataFrame, stage_filters: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate a layer into one row of totals, or one row per stage if `stage_filters` is given."""
    amount_columns = [
        column for column in ("amount", "sum_amount") if column in rows.columns
    ]
    amount = F.col(amount_columns[0]) if amount_columns else F.lit(None).cast("double")
    records_per_row = F.col("txn_count") if name == "gold" else F.lit(1)

    def build_aggregates(condition: Column) -> list[Column]:
        return [
            F.lit(name).alias("layer"),
            F.count_if(condition).alias("row_count"),
            F.coalesce(F.sum(F.when(condition, records_per_row)), F.lit(0)).alias(
                "record_count"
            ),
            F.sum(F.when(condition, amount)).alias("sum_amount"),
        ]

    if not stage_filters:
        return rows.agg(*build_aggregates(F.lit(True)))
    stage_structs = (
        F.struct(F.lit(number).alias("stage"), *build_aggregates(stage_filter))
        for number, stage_filter in enumerate(stage_filters, 1)
    )
    return rows.agg(F.array(*stage_structs).alias("stages")).select(F.inline("stages"))
