"""Distributed listing and reading of files and folders as DataFrame rows.

Spark's built-in sources skip empty files and names that start with a dot or underscore. These functions include them.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedgate.storage import Storage
from feedgate.tasks import line_parts, trees
from feedgate.workspace import materialize

ENTRIES_PER_TASK = 10_000

# Minimum amount of work that justifies the overhead of launching a task.
_WORTHWHILE_BYTES = 32 << 20
_WORTHWHILE_ENTRIES = 100
_ENTRIES_SCHEMA = "relative_path string, size_bytes bigint, is_unlisted boolean"


@dataclass(frozen=True)
class FileTree:
    """A recursive listing. ``entries`` has ``relative_path`` (empty for ``root``) and ``size_bytes`` (null for folders)."""

    root: str
    entries: DataFrame
    n_entries: int
    n_bytes: int

    def n_tasks(self, range_bytes: int) -> int:
        """Return the task count: one per core the workload can keep busy, or more for many files or bytes."""
        n_useful_tasks = math.ceil(
            self.n_bytes / _WORTHWHILE_BYTES + self.n_entries / _WORTHWHILE_ENTRIES
        )
        n_cores = min(
            self.entries.sparkSession.sparkContext.defaultParallelism, n_useful_tasks
        )
        return max(
            n_cores,
            math.ceil(self.n_bytes / range_bytes),
            math.ceil(self.n_entries / ENTRIES_PER_TASK),
            1,
        )

    def ranges(self, range_bytes: int) -> DataFrame:
        """Split the entries into ``start``/``end`` ranges of up to ``range_bytes``, with at least one row per entry."""
        last_offset = F.greatest(F.col("size_bytes") - 1, F.lit(0))
        starts_df = self.entries.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_offset, F.lit(range_bytes)))
        )
        ranges_df = starts_df.withColumn(
            "end", F.least(F.col("start") + range_bytes, "size_bytes")
        )
        return ranges_df.repartition(self.n_tasks(range_bytes))


def list_tree(
    spark: SparkSession, root: str, entries_per_task: int = ENTRIES_PER_TASK
) -> FileTree:
    """Recursively list ``root``, a file or folder, including ``root`` itself. The result is materialized.

    Each task traverses a folder until it has listed ``entries_per_task`` entries; unvisited folders are distributed
    across the tasks of the next iteration. No filesystem supports splitting the listing of a single folder.
    """
    root = Storage(spark, root).uri(root)
    list_entries = partial(trees.list_entries, root=root, max_entries=entries_per_task)
    pending_df = spark.range(1, numPartitions=1).select(
        F.lit("").alias("relative_path")
    )
    listings, n_entries, n_bytes = [], 0, 0
    while True:
        observation = Observation()
        metrics = (
            "count(*) AS n_rows",
            "count_if(is_unlisted) AS n_unlisted",
            "zeroifnull(sum(size_bytes)) AS n_bytes",
        )
        listings.append(
            materialize(
                pending_df.mapInArrow(list_entries, _ENTRIES_SCHEMA).observe(
                    observation, *map(F.expr, metrics)
                )
            )
        )
        n_pending = observation.get["n_unlisted"]
        n_entries = n_entries + observation.get["n_rows"] - n_pending
        n_bytes = n_bytes + observation.get["n_bytes"]
        if not n_pending:
            entries_df = (
                reduce(DataFrame.union, listings)
                .filter("NOT is_unlisted")
                .drop("is_unlisted")
            )
            return FileTree(root, entries_df, n_entries, n_bytes)
        pending_df = (
            listings[-1]
            .filter("is_unlisted")
            .repartition(min(n_pending, spark.sparkContext.defaultParallelism))
        )


def with_digests(files_df: DataFrame) -> DataFrame:
    """Add ``line_count`` and ``content_sha256``, computed by streaming the file at each row's ``path``."""
    return _map_files(
        files_df, trees.digest_files, "line_count bigint, content_sha256 string"
    )


def with_existence(files_df: DataFrame) -> DataFrame:
    """Add ``exists``: whether there is a file or folder at each row's ``path``."""
    return _map_files(files_df, trees.look_up_paths, "exists boolean")


def with_part_lines(folders_df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``line`` of the CSV part files directly inside the folder at its ``path``.

    Spark's text source would hold the listing of all folders on the driver and launch a task for every few files.
    """
    parts_df = materialize(_map_files(folders_df, line_parts.list_parts, "part string"))
    text_df = _map_files(
        parts_df, line_parts.read_parts, "text binary", spread_by="part"
    )
    return text_df.select(
        *folders_df.columns,
        F.explode(F.split(F.col("text").cast("string"), "\n")).alias("line"),
    )


def _map_files(
    files_df: DataFrame, task: Callable, added_columns_ddl: str, spread_by: str = "path"
) -> DataFrame:
    partitioned_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, spread_by
    )
    return partitioned_df.mapInArrow(
        task, f"{files_df.schema.toDDL()}, {added_columns_ddl}"
    )
