"""Test helper for counting the input rows read by Spark tasks."""

from pyspark.sql import SparkSession


class RowsReadCounter:
    """Count rows read from files by stages started after this counter is created, including streaming stages."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext._jsc.sc()
        self._first_stage = self._next_stage()

    def total(self) -> int:
        self._context.listenerBus().waitUntilEmpty()
        stage_ids = range(self._first_stage, self._next_stage())
        return sum(
            self._context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    def _next_stage(self) -> int:
        return int(self._context.dagScheduler().nextStageId())
