"""Streaming jobs over the object store's event log, whose events may be late, out of order or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedgate.functions.paths import file_name
from feedgate.operators.sequence import running_min
from feedgate.operators.skew import salted_join
from feedgate.session import ROCKSDB_STATE_SETTINGS
from feedgate.sinks.increments import DailyLog
from feedgate.sinks.keyed_table import KeyedTable
from feedgate.store.objects import EXPORT_ROOT, FEED_FILE, IS_WRITE
from feedgate.streaming.job import StreamingJob
from feedgate.workspace import materialize, scratch_tables


class StoreInventory(StreamingJob):
    """Maintain an inventory of existing objects, each with its latest write and distinct write count.

    The state keeps tombstones for deleted paths, so a late-arriving older write cannot restore one. No
    event may be dropped, so the state also retains the ID of every write and is therefore kept in RocksDB.
    """

    _settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "path string, event_id bigint, happened_at timestamp_ntz, size_bytes bigint, write_count bigint"
        self._table = KeyedTable(spark, self._path("inventory"), schema, ["path"])

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        events = stream.select(
            "event_id", "happened_at", "operation", "path", "size_bytes"
        )
        # Deletes are idempotent, so only writes, which are counted, need deduplication state.
        deduplicated = (
            events.filter(IS_WRITE)
            .dropDuplicates(["event_id"])
            .union(events.filter(f"NOT {IS_WRITE}"))
        )
        per_path = deduplicated.groupBy("path").agg(
            F.expr("max(struct(happened_at, event_id, operation, size_bytes)) AS last"),
            F.expr(f"count_if({IS_WRITE}) AS write_count"),
        )
        updates = per_path.select("path", "last.*", "write_count")
        return updates.writeStream.outputMode("update").foreachBatch(self._apply)

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        self._table.upsert(updates, batch_id, deleted=F.expr(f"NOT {IS_WRITE}"))


class ExportOutcomes(StreamingJob):
    """Match each written export part file to its first copy to ``feed_file`` within ``max_wait_seconds``, if any.

    A stream-stream join would report an unfinished export only after the watermark had passed, and
    would drop copies logged after that. Instead, part writes and copies go to a log partitioned by day,
    and each micro-batch reads the days its events touch to recompute the matches they can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        root: str = EXPORT_ROOT,
        feed_file: str = FEED_FILE,
        max_wait_seconds: int = 600,
    ):
        super().__init__(spark, folder)
        self.root = root
        self.feed_file = feed_file
        self.max_wait_seconds = int(max_wait_seconds)
        event_schema = (
            "path string, event_id bigint, happened_at timestamp_ntz, is_copy boolean"
        )
        self._steps = DailyLog(spark, self._path("steps"), event_schema, "happened_at")
        schema = "event_id bigint, path string, status string, copy_event_id bigint, wait_seconds bigint"
        self._table = KeyedTable(spark, self._path("outcomes"), schema, ["event_id"])

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        is_copy = F.expr("operation = 'copy'") & (file_name("path") == self.feed_file)
        part_path = F.when(is_copy, F.col("source_path")).when(
            F.expr("operation = 'put'"), F.col("path")
        )
        events = stream.select(
            part_path.alias("path"), "event_id", "happened_at", is_copy.alias("is_copy")
        )
        export_events = events.filter(
            F.col("path").startswith(self.root) & file_name("path").startswith("part-")
        )
        return export_events.writeStream.foreachBatch(self._match)

    def _match(self, events: DataFrame, batch_id: int) -> None:
        wait = f"INTERVAL {self.max_wait_seconds} SECONDS"
        with scratch_tables(self.spark):
            batch = materialize(events)
            self._steps.append(batch, batch_id)
            days_df = batch.selectExpr(
                f"explode(sequence(date(happened_at - {wait}), date(happened_at + {wait})))"
            )
            days = sorted(day for (day,) in days_df.distinct().collect())
            if not days:
                return
            candidates = self._steps.read(days).distinct()
            affected = salted_join(
                candidates,
                batch.select("path").distinct(),
                ["path"],
                ["event_id"],
                "left_semi",
            )
            # Only upsert a part file's outcome if every day that could contain its copy has been read.
            required_days = F.expr(
                f"sequence(date(happened_at), date(happened_at + {wait}))"
            )
            is_covered = F.forall(required_days, lambda day: day.isin(days))
            self._table.upsert(self._outcomes(affected).filter(is_covered), batch_id)

    def _outcomes(self, events: DataFrame) -> DataFrame:
        """Match each part write to the next copy of its path, using a running minimum in descending time order."""
        descending_order = [F.desc("happened_at"), F.desc("is_copy"), "event_id"]
        copy_event = F.expr("if(is_copy, struct(happened_at, event_id), NULL)")
        reverse_minute_bucket = F.expr(
            "bigint(TIMESTAMP_NTZ '9999-12-31 23:59:59' - happened_at) div 60"
        )
        is_on_time = f"copy.happened_at <= happened_at + INTERVAL {self.max_wait_seconds} SECONDS"
        return (
            running_min(
                events,
                ["path"],
                descending_order,
                copy_event,
                "copy",
                block=reverse_minute_bucket,
            )
            .filter("NOT is_copy")
            .selectExpr(
                "event_id",
                "path",
                "happened_at",
                f"if({is_on_time}, 'delivered', 'unfinished') AS status",
                f"if({is_on_time}, copy.event_id, NULL) AS copy_event_id",
                f"if({is_on_time}, bigint(copy.happened_at - happened_at), NULL) AS wait_seconds",
            )
        )
