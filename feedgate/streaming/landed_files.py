"""Validate each landed file as soon as its arrival notification is received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedgate.landing.file_checks import check_values
from feedgate.operators.skew import salted_join
from feedgate.sinks.increments import IncrementLog
from feedgate.sources.landing import LandingArea
from feedgate.streaming.job import StreamingJob
from feedgate.workspace import materialize, scratch_tables

_MAX_RANGES = 64
_LOG_SCHEMA = "dataset string, file_id bigint, check_name string, column_name string, observed bigint, status string"


class LandedFileChecks(StreamingJob):
    """Check the values of each file in a stream of listing rows against its datasets' rules and log the results."""

    def __init__(
        self, spark: SparkSession, folder: str, lines: DataFrame, datasets: DataFrame
    ):
        super().__init__(spark, folder)
        self.lines, self.datasets = lines, datasets
        self._log = IncrementLog(spark, self._path("log"), _LOG_SCHEMA)

    def read(self) -> DataFrame:
        return self._log.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._check)

    def _check(self, files: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark):
            files = materialize(files)
            lines = materialize(filter_lines_by_files(files, self.lines))
            self._log.append(
                check_values(LandingArea(files, lines), self.datasets), batch_id
            )


def filter_lines_by_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of ``files``, using ``file_id`` range predicates so that the scan can skip other files.

    Files arrive out of order, so IDs are bucketed: an outlier gets its own range instead of widening another.
    """
    min_id, max_id = files.agg(F.min("file_id"), F.max("file_id")).first()
    if min_id is None:
        return lines.limit(0)
    bucket = F.shiftright("file_id", ((max_id - min_id) // _MAX_RANGES).bit_length())
    ranges = (
        files.groupBy(bucket)
        .agg(F.min("file_id").alias("low"), F.max("file_id").alias("high"))
        .collect()
    )
    in_range = " OR ".join(
        f"file_id BETWEEN {row.low}L AND {row.high}L" for row in ranges
    )
    return salted_join(
        lines.filter(in_range),
        files.select("file_id"),
        ["file_id"],
        ["line_no"],
        "left_semi",
    )
