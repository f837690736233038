"""An append-only log of numbered, immutable commits, for operators that persist state between runs."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.errors import DestinationExists
from feedgate.sources.tables import create_empty_table
from feedgate.storage import Storage, join_path, literal_path
from feedgate.workspace import save_table

SNAPSHOT_INTERVAL = 16

_SNAPSHOT_MARKER = "_snapshot"


class CommitLog:
    """Stores each commit as a folder of Parquet tables, published by a small pointer file that is written last.

    A failed run leaves an orphaned folder and does not change the state. Concurrent writers are not
    supported. A *snapshot* is a commit containing the full state, so a read never needs more than
    ``snapshot_every`` commits; folders older than the latest snapshot are no longer used.
    """

    def __init__(
        self, spark: SparkSession, folder: str, snapshot_every: int = SNAPSHOT_INTERVAL
    ):
        self._spark = spark
        self._folder = folder
        self._storage = Storage(spark, folder)
        self._log = join_path(folder, "commits")
        self._snapshot_every = snapshot_every

    def commits(self) -> list[str]:
        """Return the folders of the latest snapshot and all later commits, oldest first."""
        folders = []
        for version in reversed(self._numbers()):
            folders.insert(
                0,
                join_path(
                    self._folder, self._storage.read_text(join_path(self._log, version))
                ),
            )
            if self._storage.exists(join_path(folders[0], _SNAPSHOT_MARKER)):
                break
        return folders

    def compact_if_due(self, get_state: Callable[[], Mapping[str, DataFrame]]) -> None:
        """Commit the tables from ``get_state`` as a snapshot if another commit would exceed ``snapshot_every``."""
        if len(self.commits()) >= self._snapshot_every:
            with self.commit() as folder:
                for table, df in get_state().items():
                    save_table(df, join_path(folder, table))
                self._storage.create_text(join_path(folder, _SNAPSHOT_MARKER), "")

    @contextmanager
    def commit(self) -> Iterator[str]:
        """Yield a new folder to write tables to, and publish it as the next commit if the block succeeds."""
        version = f"{len(self._numbers()):012d}"
        folder_name = f"{version}-{uuid.uuid4().hex}"
        yield join_path(self._folder, folder_name)
        if self._storage.exists(join_path(self._log, version)):
            raise DestinationExists(
                f"Another job has changed {self._folder} meanwhile."
            )
        self._storage.create_text(join_path(self._log, version), folder_name)

    def read(
        self, table: str, schema: str, commits: list[str] | None = None
    ) -> DataFrame:
        """Read ``table`` from ``commits`` (default: the active ones), adding each row's version as ``commit``."""
        paths = [
            join_path(folder, table)
            for folder in (self.commits() if commits is None else commits)
        ]
        paths = [literal_path(path) for path in paths if self._storage.exists(path)]
        if not paths:
            return create_empty_table(self._spark, f"{schema}, commit bigint")
        version = F.regexp_extract(
            "_metadata.file_path", r"/(\d{12})-[0-9a-f]{32}/[^/]+/[^/]+$", 1
        ).cast("bigint")
        return (
            self._spark.read.schema(schema)
            .parquet(*paths)
            .withColumn("commit", version)
        )

    def _numbers(self) -> list[str]:
        return [name for name in self._storage.children(self._log) if name.isdigit()]
