"""Progress logging for streaming queries, with one line per micro-batch."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    StreamingQueryListener,
    StreamingQueryProgress,
)

log = logging.getLogger(__name__)


def log_progress(spark: SparkSession) -> None:
    """Register a listener that logs the session's query progress. Stopping the session flushes pending events."""
    spark.streams.addListener(_ProgressListener())


class _ProgressListener(StreamingQueryListener):
    def onQueryStarted(self, event) -> None:
        log.info("%s started", event.name)

    def onQueryProgress(self, event) -> None:
        log.info(describe(event.progress))

    def onQueryTerminated(self, event) -> None:
        log.info("query %s %s", event.id, "failed" if event.exception else "ended")


def describe(progress: StreamingQueryProgress) -> str:
    """Format a batch's row count and duration, plus its watermark and state metrics if present.

    Rows are partially aggregated before reaching the state store, so one late aggregate may represent many input rows.
    """
    metrics = [f"{progress.numInputRows} rows read in {progress.batchDuration} ms"]
    if watermark := progress.eventTime.get("watermark"):
        metrics.append(f"watermark {watermark}")
    if state_operators := progress.stateOperators:
        metrics.append(
            f"{sum(op.numRowsUpdated for op in state_operators)} totals updated"
        )
        metrics.append(f"{sum(op.numRowsRemoved for op in state_operators)} closed")
        metrics.append(
            f"{sum(op.numRowsDroppedByWatermark for op in state_operators)} dropped as late"
        )
    return f"{progress.name} batch {progress.batchId}: {', '.join(metrics)}"
