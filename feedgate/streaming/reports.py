"""Validation reports that update incrementally as rows arrive.

Late rows must not be dropped, so there are no watermarks. State still stays small: it holds
counters per dataset or per dataset and window, which are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedgate.operators.evaluate import (
    REPORT_SCHEMA,
    SAMPLE_SIZE,
    is_invalid,
    evaluate_suite,
    violations,
)
from feedgate.operators.ranking import get_top_n_rows
from feedgate.plans.suite import Suite
from feedgate.sinks.keyed_table import KeyedTable
from feedgate.streaming.job import StreamingJob


class RunningReport(StreamingJob):
    """Maintain a ``suite`` report per dataset that always matches a batch run over the rows processed so far."""

    def __init__(self, spark: SparkSession, folder: str, suite: Suite):
        super().__init__(spark, folder)
        self.suite = suite
        schema = f"dataset_name string, checks array<struct<{REPORT_SCHEMA}>>"
        self._table = KeyedTable(spark, self._path("report"), schema, ["dataset_name"])

    def read(self) -> DataFrame:
        return self._table.read().selectExpr("dataset_name", "inline(checks)")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        updates = evaluate_suite(stream, self.suite, ["dataset_name"])
        return updates.writeStream.outputMode("update").foreachBatch(self._table.upsert)


class ViolationWindows(StreamingJob):
    """Count on-time rows, invalid on-time rows and late rows per dataset and tumbling window of ``updated_at``.

    A row is late if it landed more than ``late_after_hours`` after it was updated. This depends only on
    the row itself, so the counts are independent of arrival order and micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        suite: Suite,
        window_hours: int = 6,
        late_after_hours: int = 48,
    ):
        super().__init__(spark, folder)
        self.suite = suite
        self.window_hours = window_hours
        self.late_after_hours = late_after_hours
        schema = (
            "dataset_name string, window_start timestamp_ntz, "
            "on_time_rows bigint, invalid_rows bigint, late_rows bigint"
        )
        self._table = KeyedTable(
            spark, self._path("windows"), schema, ["dataset_name", "window_start"]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        is_late = F.expr(
            f"landed_at > updated_at + INTERVAL {int(self.late_after_hours)} HOURS"
        )
        counts = stream.groupBy(
            "dataset_name", F.window("updated_at", f"{int(self.window_hours)} hours")
        ).agg(
            F.count_if(~is_late).alias("on_time_rows"),
            F.count_if(~is_late & is_invalid(stream, self.suite)).alias("invalid_rows"),
            F.count_if(is_late).alias("late_rows"),
        )
        updates = counts.withColumn("window_start", F.col("window.start"))
        return updates.writeStream.outputMode("update").foreachBatch(self._table.upsert)


class LatestFailures(StreamingJob):
    """Track the ``size`` most recently landed violations and the total violation count per dataset and value check.

    Each micro-batch is reduced to its latest rows and counts before being merged with the stored
    results. Per-key state would cause skew by sending all rows of a high-volume dataset to one task.
    """

    _KEYS = ("dataset_name", "check_name", "column_name")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        suite: Suite,
        row_schema: str,
        size: int = SAMPLE_SIZE,
    ):
        super().__init__(spark, folder)
        self.suite, self.size = suite, size
        schema = (
            "dataset_name string, check_name string, column_name string, violation_count bigint, "
            f"samples array<struct<landed_at timestamp_ntz, row_id bigint, record struct<{row_schema}>>>"
        )
        self._table = KeyedTable(spark, self._path("samples"), schema, self._KEYS)

    def read(self) -> DataFrame:
        """Return one row per sample, with its rank as ``place`` (1 is latest) and the violating row as ``record``."""
        exploded = self._table.read().selectExpr(
            "*", "posexplode(samples.record) AS (index, record)"
        )
        return exploded.selectExpr(
            *self._KEYS, "index + 1 AS place", "record", "violation_count"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        failures = violations(stream, self.suite).withColumn(
            "dataset_name", F.col("record.dataset_name")
        )
        return failures.writeStream.foreachBatch(self._merge)

    def _merge(self, failures: DataFrame, batch_id: int) -> None:
        counts = failures.groupBy(*self._KEYS).agg(
            F.expr("count(*) AS violation_count")
        )
        latest = get_top_n_rows(
            failures,
            self._KEYS,
            [F.desc("record.landed_at"), F.desc("record.row_id")],
            self.size,
        )
        samples = latest.selectExpr(
            *self._KEYS,
            "array(struct(record.landed_at, record.row_id, record)) AS samples",
        )
        merged = (
            self._table.read()
            .unionByName(counts, allowMissingColumns=True)
            .unionByName(samples, allowMissingColumns=True)
            .groupBy(*self._KEYS)
            .agg(
                F.expr("sum(violation_count) AS violation_count"),
                F.expr(
                    f"slice(sort_array(flatten(collect_list(samples)), false), 1, {int(self.size)}) AS samples"
                ),
            )
        )
        self._table.upsert(merged, batch_id)
