"""Recovery drills: replay real traffic, interrupt the job, and report totals for the persisted data.

Use them to validate new storage or a new Spark version before running the production job on it.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.payments import control_totals
from swipelake.functions.times import HOUR, period_start
from swipelake.operators.messages import parse, to_bronze, to_silver
from swipelake.plans.ingest.layers import build_catch_up_pipeline
from swipelake.schemas import SILVER
from swipelake.sinks.layer import Layer
from swipelake.sources.tables import read_table, stream_table
from swipelake.streaming.deliveries import DELIVERY, Inbox, with_hourly_delivery
from swipelake.streaming.pipeline import Pipeline
from swipelake.streaming.queries import CHECKPOINT_DIR, Query
from swipelake.workspace import job_folder


def medallion_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restart the five-layer pipeline halfway through the topic and return the totals written by each run.

    The second run reads only new records and restores the state of open windows from the checkpoint.
    """
    root = job_folder(spark, output)
    records = read_table(spark, data_dir, "topic_records")
    arrival_micros = F.unix_micros("timestamp")
    twice_midpoint = records.agg(F.min(arrival_micros) + F.max(arrival_micros)).scalar()
    tagged_records = records.withColumn(
        DELIVERY, F.when(2 * arrival_micros < twice_midpoint, 1).otherwise(2)
    )

    inbox = Inbox(root)
    pipeline = build_catch_up_pipeline(root, inbox.topic)
    first_run_batches = pipeline.batch_ids()
    for run_number, delivery in inbox.split(tagged_records).items():
        inbox.deliver(delivery)
        pipeline.run()
        if run_number == 1:
            first_run_batches = pipeline.batch_ids()
    inbox.clear()
    second_run_batches = {
        name: batch_ids - first_run_batches[name]
        for name, batch_ids in pipeline.batch_ids().items()
    }

    def get_run_totals(run_number: int, batch_ids: dict[str, set[int]]) -> DataFrame:
        return pipeline.totals(batch_ids).select(F.lit(run_number).alias("run"), "*")

    return get_run_totals(1, first_run_batches).union(
        get_run_totals(2, second_run_batches)
    )


class _FailOnceSink:
    """A sink that fails once, after writing the given batch but before it is committed to the checkpoint."""

    def __init__(self, layer: Layer, batch_id: int):
        self._layer = layer
        self._batch_id = batch_id
        self.crashed = False

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._layer.write_batch(batch_df, batch_id)
        if batch_id == self._batch_id and not self.crashed:
            self.crashed = True
            raise RuntimeError(f"recovery drill: planned crash after batch {batch_id}")

    def has_batches(self) -> bool:
        return self._layer.has_batches()


def sink_batch_retry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Crash the silver stream just after it writes its last hourly batch, restart it, and return hourly totals.

    The retried batch overwrites the first attempt, so no rows are lost or duplicated.
    """
    root = job_folder(spark, output)
    deliveries = (
        with_hourly_delivery(read_table(spark, data_dir, "topic_records"))
        .select(DELIVERY)
        .distinct()
    )
    records = stream_table(spark, data_dir, "topic_records")
    inbox = Inbox(root)
    payments = to_silver(parse(to_bronze(inbox.stream())))
    checkpoint = root / CHECKPOINT_DIR / "silver"
    failing_sink = _FailOnceSink(
        Layer(root / "silver", SILVER), batch_id=deliveries.count() - 1
    )
    # Use a fresh sink to simulate a new process, which sees only what the first attempt persisted.
    silver = Layer(root / "silver", SILVER)
    try:
        inbox.replay_hourly(records, Query(payments, failing_sink, checkpoint))
    except StreamingQueryException:
        if not failing_sink.crashed:
            raise
        inbox.replay_hourly(records, Query(payments, silver, checkpoint))

    by_hour = silver.read().groupBy(period_start("kafka_ts", HOUR).alias("hour_start"))
    return by_hour.agg(*control_totals())


def lake_replay_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair a lake in place by replaying bronze, resume the stream, and return the totals after each stage.

    Stage 1 ingests all but the last hour of the topic, with gold dropping late rows. Stage 2 replays bronze to
    backfill them. Stage 3 repeats the replay to show it is idempotent. Stage 4 resumes the stream with the last hour.
    """
    root = job_folder(spark, output)
    inbox = Inbox(root)
    hourly_deliveries = list(
        inbox.split(
            with_hourly_delivery(read_table(spark, data_dir, "topic_records"))
        ).values()
    )
    stages = (
        lambda job: inbox.feed(hourly_deliveries[:-1], job.queries()),
        Pipeline.replay,
        Pipeline.replay,
        lambda job: inbox.feed(hourly_deliveries[-1:], job.queries()),
    )
    snapshots = []
    for stage in stages:
        pipeline = build_catch_up_pipeline(root, inbox.topic)
        stage(pipeline)
        snapshots.append(pipeline.snapshot())
    return pipeline.totals(stages=snapshots)
