"""Track corrections that producers make to previously sent payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.operators.joins import lookup_join
from swipelake.operators.ordered import with_previous
from swipelake.operators.versions import PAYMENT_PRECEDENCE
from swipelake.sources.tables import read_table
from swipelake.workspace import materialize, materialize_if_large

_TRACKED_COLUMNS = ("status", "amount")


def find_corrections(silver: DataFrame) -> DataFrame:
    """Return each payment version whose status or amount differs from the previous version."""
    # Few payments ever change. Filter to those first to avoid sorting the message text of the rest.
    state_counts = (
        silver.select("txn_id", *_TRACKED_COLUMNS).distinct().groupBy("txn_id").count()
    )
    changed_ids = materialize_if_large(
        state_counts.filter(F.col("count") > 1).select("txn_id")
    )
    versions = lookup_join(
        silver.select("txn_id", *PAYMENT_PRECEDENCE, *_TRACKED_COLUMNS),
        changed_ids,
        ["txn_id"],
    )
    transitions = with_previous(
        materialize(versions.distinct()),
        ["txn_id"],
        PAYMENT_PRECEDENCE,
        *_TRACKED_COLUMNS,
    )
    previous_state = F.struct(*(f"previous.{name}" for name in _TRACKED_COLUMNS))
    return transitions.filter(
        F.col("previous").isNotNull() & (previous_state != F.struct(*_TRACKED_COLUMNS))
    ).select(
        "txn_id",
        F.col("previous.kafka_ts").alias("previous_at"),
        F.col("kafka_ts").alias("corrected_at"),
        *(
            F.col(f"previous.{name}").alias(f"previous_{name}")
            for name in _TRACKED_COLUMNS
        ),
        *_TRACKED_COLUMNS,
    )


def payment_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every correction to a payment's status or amount. Gold counts each one as a separate payment."""
    return find_corrections(read_table(spark, data_dir, "silver_history"))
