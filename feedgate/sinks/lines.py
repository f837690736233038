"""Write many outputs from one DataFrame of lines: Spark sorts the lines, then tasks stage and rename the outputs.

``outputs`` holds each ``file_id`` and its destination ``path``. ``rows`` holds the ``file_id``, a ``line_no`` to sort
by, and the columns referenced by the ``line`` expression. An output with no rows is written empty.

A partitioned write would create a folder and a checksum file per output, which the driver commits and cleans up
sequentially. Here the driver only handles the few outputs that span multiple tasks.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.paths import sanitize_path_segment
from feedgate.sinks.files import JOINED_NAME, join_parts
from feedgate.storage import Storage, join_path
from feedgate.tasks import line_parts, renames
from feedgate.workspace import materialize, scratch_tables

LINES_PER_PART = 100_000


def write_line_files(
    outputs: DataFrame,
    rows: DataFrame,
    line: Column,
    folder: str,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write each output as a single file under ``folder``, overwriting any existing file."""
    spark = rows.sparkSession
    storage = Storage(rows.sparkSession, folder)
    with storage.staging_folder(folder) as staging_dir, scratch_tables(spark):
        staged_df, multipart_folders = _stage(
            rows, line, staging_dir, lines_per_part, False
        )
        join_parts(spark, storage, multipart_folders)
        staged_path = F.when(
            F.size("parts") > 1, F.concat("folder", F.lit(f"/{JOINED_NAME}"))
        ).otherwise(F.col("parts")[0])
        _rename(
            outputs,
            staged_df.select("file_id", staged_path.alias("staged")),
            renames.rename_files,
            staging_dir,
        )


def write_line_folders(
    outputs: DataFrame,
    rows: DataFrame,
    line: Column,
    folder: str,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write each output as a new folder of part files in ``folder``, with a success marker."""
    spark = rows.sparkSession
    with Storage(spark, folder).staging_folder(folder) as staging_dir, scratch_tables(
        spark
    ):
        staged_df, _ = _stage(rows, line, staging_dir, lines_per_part, True)
        _rename(
            outputs,
            staged_df.selectExpr("file_id", "folder AS staged"),
            renames.rename_folders,
            staging_dir,
        )


def build_path_column(spark: SparkSession, folder: str, name: Column) -> Column:
    """Build the full path in ``folder`` for a data-derived ``name``, sanitizing the name."""
    return F.concat(
        F.lit(Storage(spark, folder).uri(folder) + "/"), sanitize_path_segment(name)
    )


def _stage(
    rows: DataFrame,
    line: Column,
    staging_dir: str,
    lines_per_part: int,
    in_folders: bool,
) -> tuple[DataFrame, list[str]]:
    """Stage the lines; return each ``file_id`` with its ``parts`` and ``folder``, plus the multipart folders.

    A large file is split across tasks, but only at line numbers that are multiples of ``lines_per_part``.
    Single-part files share a folder with other files unless ``in_folders`` is set.
    """
    spark = rows.sparkSession
    storage = Storage(rows.sparkSession, staging_dir)
    # Every file has a fixed overhead however small it is, so Spark must not coalesce the partitions by size.
    partitioned_df = rows.repartitionByRange(
        _get_parallelism(spark), "file_id", F.expr(f"line_no div {int(lines_per_part)}")
    )
    text = (
        F.concat(F.coalesce(line, F.lit("")), F.lit("\n")).cast("binary").alias("text")
    )
    text_df = partitioned_df.sortWithinPartitions("file_id", "line_no").select(
        F.col("file_id").cast("bigint"), text
    )
    write_parts = partial(
        line_parts.write_parts,
        root=join_path(staging_dir, "parts"),
        in_folders=in_folders,
    )
    parts_df = materialize(
        text_df.mapInArrow(write_parts, "file_id bigint, part string")
    )
    multipart_folder = F.concat(
        F.lit(join_path(staging_dir, "divided/")), F.col("file_id").cast("string")
    )
    folder = F.when(F.size("parts") > 1, multipart_folder).otherwise(
        F.regexp_replace(F.col("parts")[0], r"/[^/]*\z", "")
    )
    staged_df = (
        parts_df.groupBy("file_id")
        .agg(F.collect_list("part").alias("parts"))
        .withColumn("folder", folder)
    )
    # Only files that cross a partition boundary have multiple parts, so there are few rows to collect.
    multipart_files = staged_df.filter(F.size("parts") > 1).collect()
    for row in multipart_files:
        storage.make_folder(row.folder)
        storage.rename_all(
            {part: join_path(row.folder, part.rpartition("/")[2]) for part in row.parts}
        )
    return staged_df, [row.folder for row in multipart_files]


def _rename(
    outputs: DataFrame, staged_df: DataFrame, task: Callable, staging_dir: str
) -> None:
    moves_df = (
        outputs.select("file_id", "path")
        .join(staged_df, "file_id", "left")
        .select("staged", "path")
    )
    partitioned_df = moves_df.repartition(
        _get_parallelism(outputs.sparkSession), "path"
    )
    partitioned_df.mapInArrow(
        partial(task, drafts=staging_dir), moves_df.schema
    ).write.format("noop").mode("append").save()


def _get_parallelism(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
