"""Append-only Parquet tables for streaming output."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.sources.tables import create_empty_table
from feedgate.storage import Storage, join_path, literal_path


class IncrementLog:
    """A table partitioned by ``increment=N``. Replaying a micro-batch overwrites its partition, so appends are idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._columns = StructType.fromDDL(schema).names

    def append(self, df: DataFrame, increment: int) -> None:
        df.select(*self._columns).write.parquet(
            join_path(self.path, f"increment={increment}"), mode="overwrite"
        )

    def read(self, increment: int | None = None) -> DataFrame:
        """Read the whole table, or only ``increment`` if given."""
        path = (
            self.path
            if increment is None
            else join_path(self.path, f"increment={increment}")
        )
        if not Storage(self.spark, path).exists(path):
            return create_empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(literal_path(path))
            .select(*self._columns)
        )


class DailyLog:
    """Like :class:`IncrementLog`, but partitioned by ``day=D/increment=N`` so reads scan only the requested days."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time_column: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._time_column = time_column
        self._columns = StructType.fromDDL(schema).names

    def append(self, df: DataFrame, increment: int) -> None:
        partition_columns = {
            "day": F.col(self._time_column).cast("date"),
            "increment": F.lit(increment),
        }
        writer = (
            df.select(*self._columns)
            .withColumns(partition_columns)
            .hint("rebalance", "day")
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", list(partition_columns)
        )

    def read(self, days: Iterable[date]) -> DataFrame:
        existing_partitions = set(Storage(self.spark, self.path).children(self.path))
        partition_paths = [
            literal_path(join_path(self.path, f"day={day}"))
            for day in days
            if f"day={day}" in existing_partitions
        ]
        if not partition_paths:
            return create_empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *partition_paths, recursiveFileLookup=True
        )
