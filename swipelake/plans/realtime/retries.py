"""Match declined payments to their approved retries.

The job runs two streaming queries. The first parses each micro-batch once and collapses duplicate
messages into one attempt with a count. The second self-joins those attempts, so a message repeated a
million times in a batch is a single attempt in the join state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.payments import APPROVED, DECLINED, all_not_null
from swipelake.functions.times import MINUTE, period_index
from swipelake.operators.messages import parse_timestamped_payments
from swipelake.operators.windows import ALLOWED_LATENESS, with_watermark_column
from swipelake.sinks.layer import Layer
from swipelake.sources.tables import stream_table
from swipelake.streaming.queries import CHECKPOINT_DIR, Query, run
from swipelake.workspace import job_folder

RETRY_SPAN = 5 * MINUTE

# Each attempt is replicated this many times in the join state. Cannot be changed for an existing checkpoint.
SALT_BUCKETS = 2

_PURCHASE_KEYS = ["card_id", "merchant", "currency", "amount"]

# Rows are exploded in chunks of this many copies so the work can be distributed across tasks.
_EXPLODE_CHUNK_SIZE = 100_000


def count_attempts(records: DataFrame) -> DataFrame:
    """Count the `copies` of each distinct approved or declined payment with non-null purchase keys and event time."""
    payments = parse_timestamped_payments(records, *_PURCHASE_KEYS, "status").select(
        *_PURCHASE_KEYS, "status", "txn_id", "event_time"
    )
    attempts = payments.filter(
        all_not_null(*_PURCHASE_KEYS) & F.col("status").isin(APPROVED, DECLINED)
    )
    return attempts.groupBy(*attempts.columns).agg(F.count("*").alias("copies"))


def match_retries(
    attempts: DataFrame,
    max_gap: timedelta = RETRY_SPAN,
    lateness: timedelta = ALLOWED_LATENESS,
    salts: int = SALT_BUCKETS,
) -> DataFrame:
    """Join each decline to every approval of the same purchase with a different `txn_id`, up to `max_gap` later.

    Each pair is emitted once, with its number of `copies`. The join key includes a time bucket, so an approval
    is compared only with declines from two buckets, and Spark can evict state that is too old to match. Both
    sides are also salted by `txn_id` into `salts` buckets, with a separate join key for each combination of
    salts. This distributes a burst of attempts for one purchase across up to `salts ** 2` tasks.
    """

    def build_join_side(status: str, prefix: str, other_prefix: str) -> DataFrame:
        renames = {
            "txn_id": f"{prefix}_txn_id",
            "event_time": f"{prefix}_at",
            "copies": f"{prefix}_copies",
        }
        join_keys = {
            "period": period_index("event_time", max_gap),
            f"{prefix}_salt": F.pmod(F.hash("txn_id"), F.lit(salts)),
        }
        df = (
            attempts.filter(F.col("status") == status)
            .drop("status")
            .withColumns(join_keys)
        )
        df = df.withColumn(f"{other_prefix}_salt", F.explode(F.lit(list(range(salts)))))
        return with_watermark_column(
            df, f"{prefix}_clock", lateness
        ).withColumnsRenamed(renames)

    declines = build_join_side(DECLINED, "declined", "approved")
    approvals = build_join_side(APPROVED, "approved", "declined")
    declines = declines.withColumn(
        "period", F.explode(F.array("period", F.col("period") + 1))
    )
    declined_time = F.col("declined_clock")
    approved_time = F.col("approved_clock")
    pairs = declines.join(
        approvals, [*_PURCHASE_KEYS, "period", "declined_salt", "approved_salt"]
    ).filter(
        (approved_time > declined_time)
        & (approved_time <= declined_time + F.lit(max_gap))
        & (F.col("declined_txn_id") != F.col("approved_txn_id"))
    )
    copies = (F.col("declined_copies") * F.col("approved_copies")).alias("copies")
    attempt_columns = (
        "declined_txn_id",
        "declined_at",
        "approved_txn_id",
        "approved_at",
    )
    return pairs.select(*_PURCHASE_KEYS, *attempt_columns, copies)


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Replicate each row `copies` times."""
    chunks = rows.withColumn(
        "copies", F.explode(F.sequence("copies", F.lit(1), F.lit(-_EXPLODE_CHUNK_SIZE)))
    )
    repartitioned = chunks.repartition(*chunks.columns)
    return repartitioned.withColumn(
        "copies",
        F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(_EXPLODE_CHUNK_SIZE)))),
    ).drop("copies")


def stream_decline_retry_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str | None = None,
    salts: int = SALT_BUCKETS,
) -> DataFrame:
    """Match declined payments to retries approved within five minutes, using a stream-stream join.

    With a `trigger`, both queries run concurrently until stopped. Otherwise they process the available data in sequence.
    """
    root = job_folder(spark, output)
    records = stream_table(spark, data_dir, "topic_records")
    attempts = Layer(root / "attempts", count_attempts(records).schema)
    matches = _explode_copies(match_retries(attempts.stream(), salts=salts))
    pairs = Layer(root / "pairs", matches.schema)
    count_query = Query(
        records, attempts, root / CHECKPOINT_DIR / "attempts", per_batch=count_attempts
    )
    match_query = Query(matches, pairs, root / CHECKPOINT_DIR / "pairs")
    if trigger:
        run(count_query, match_query, trigger=trigger)
    else:
        run(count_query)
        run(match_query)
    return pairs.read()
