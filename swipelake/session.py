"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.swipelake.rowsPerTask"


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. `master` defaults to the one passed to spark-submit.

    The jobs also run on any other session: results do not depend on the session time zone or ANSI mode.
    """
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Sinks rebuild their plans for every batch, and capturing each call site adds JVM round trips.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(options or {}),
    }
    builder = SparkSession.builder.appName("swipelake").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count up to which a single task is faster than distributing the work."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    return with_settings(
        spark,
        {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        },
    )
