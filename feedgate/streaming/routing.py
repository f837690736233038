"""Route incoming rows to a quarantine or to date-partitioned feeds.

Both jobs are stateless and use Spark's file sink. Its metadata log lists the files of committed
micro-batches, so readers of the output folder never see duplicate rows or a partial batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from feedgate.dialects import FEED
from feedgate.functions.columns import quoted
from feedgate.functions.paths import date_stamp
from feedgate.plans.suite import Suite
from feedgate.sources.csv import csv_options
from feedgate.sources.tables import create_file_stream_reader, create_empty_table
from feedgate.storage import Storage
from feedgate.streaming.job import StreamingJob
from feedgate.validation.quarantine import with_destination


class StreamingQuarantine(StreamingJob):
    """Write accepted and quarantined rows to a single output, partitioned by ``destination``."""

    def __init__(self, spark: SparkSession, folder: str, suite: Suite, row_schema: str):
        super().__init__(spark, folder)
        self.suite = suite
        self._schema = f"{row_schema}, reasons string, destination string"

    def read(self) -> DataFrame:
        """Return accepted and quarantined rows. Filtering on ``destination`` prunes the other partition."""
        path = self._path("rows")
        if not Storage(self.spark, path).exists(path):
            return create_empty_table(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(path)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = with_destination(stream, self.suite).writeStream.format("parquet")
        return writer.partitionBy("destination").option("path", self._path("rows"))


class StreamingFeeds(StreamingJob):
    """Append CSV files with a header of ``columns`` to standard feeds, partitioned by the date column ``day``."""

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str], day: str
    ):
        super().__init__(spark, folder)
        self.day = day
        self._as_text = ", ".join(f"{quoted(name)} string" for name in columns)

    def watch(
        self,
        input_folder: str,
        max_files_per_trigger: int | None = None,
        multiline: bool = True,
    ) -> DataFrame:
        """Stream the CSV files that arrive in ``input_folder``. A header mismatch fails the query."""
        reader = create_file_stream_reader(
            self.spark, self._as_text, max_files_per_trigger
        )
        return reader.options(**csv_options(multiline)).csv(input_folder)

    def read(self) -> DataFrame:
        """Return all feeds, with ``feed_date`` as YYYYMMDD, or null where ``day`` was not a valid date."""
        path = self._path("feeds")
        schema = f"{self._as_text}, feed_date string"
        if not Storage(self.spark, path).exists(path):
            return create_empty_table(self.spark, schema)
        # Use PERMISSIVE mode: via the sink's metadata log, Spark also expects the partition column in each line.
        return (
            self.spark.read.schema(schema)
            .options(**FEED.read_options())
            .csv(path, mode="PERMISSIVE")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        with_feed_date = stream.withColumn(
            "feed_date", date_stamp(stream[quoted(self.day)].try_cast("date"))
        )
        writer = with_feed_date.writeStream.format("csv").options(
            **FEED.write_options()
        )
        return writer.partitionBy("feed_date").option("path", self._path("feeds"))
