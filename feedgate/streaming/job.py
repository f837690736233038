"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedgate.storage import join_path
from feedgate.workspace import session_settings

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class StreamingJob(ABC):
    """A streaming job that stores its output and checkpoint in ``folder`` and resumes from there on restart.

    Spark may replay a micro-batch after a failure, so every job keys its writes by batch ID to
    make them idempotent.
    """

    # Session settings that the job requires. Values already recorded in a checkpoint take precedence.
    _settings: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter: ...

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as '1 minute', or else with ``availableNow``.

        Each state partition adds a commit per micro-batch, and the partition count is fixed at the first
        start. ``state_partitions`` defaults to the session's number of shuffle partitions.
        """
        writer = self._writer(stream).option(
            "checkpointLocation", self._path("progress")
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        settings = self._settings | (
            {_SHUFFLE_PARTITIONS_SETTING: str(state_partitions)}
            if state_partitions
            else {}
        )
        # A query copies the session's settings when it starts.
        with session_settings(stream.sparkSession, settings):
            return writer.start()

    def catch_up(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, state_partitions=state_partitions).awaitTermination()

    def _path(self, *names: str) -> str:
        return join_path(self.folder, *names)
