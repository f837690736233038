"""Manage intermediate results in storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feedgate.errors import ConfigurationError
from feedgate.storage import Storage, literal_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ConfigurationError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedgate-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{_scratch_folder.get() or shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply ``settings`` within the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created within the block on exit.

    Each table's shuffle files are cleaned up as soon as it is written. To keep a result beyond the
    block, save it to a path chosen before entering the block.
    """
    parent = shared_folder(spark)
    shuffle_cleanup = session_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})
    with Storage(spark, parent).staging_folder(parent) as folder, shuffle_cleanup:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def save_table(
    rows: DataFrame, path: str, replace: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet and return the saved table. ``replace`` overwrites an existing table entirely."""
    spark = rows.sparkSession
    with (
        Storage(spark, path).writing(path, replace) if replace else nullcontext(path)
    ) as target:
        rows.write.parquet(target, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(literal_path(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write it to the shared folder and read it back.

    This truncates the lineage, and the result survives executor loss. It also gives Spark accurate
    size statistics, so the table is broadcast in a join only if it really is small.
    """
    return save_table(rows, new_folder_path(rows.sparkSession, "intermediate"))
