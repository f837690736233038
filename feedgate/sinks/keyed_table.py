"""A versioned Parquet table with one row per key that supports upserts and deletes across runs."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.functions.columns import quoted
from feedgate.operators.ranking import get_latest_rows
from feedgate.sources.tables import create_empty_table
from feedgate.storage import Storage, join_path, literal_path
from feedgate.workspace import materialize

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SNAPSHOTS, _CHANGES = "snapshots", "changes"


class KeyedTable:
    """A merge-on-read table in which each upsert writes only the changed rows, to ``changes/version=N``.

    A version is committed once Spark writes its ``_SUCCESS`` marker and is immutable after that. An
    interrupted upsert therefore leaves the previous version readable, and retrying with the same
    version number is idempotent. Every ``snapshot_every``-th version is a full snapshot instead, which
    bounds the number of versions a read has to merge; earlier versions are then no longer needed.
    Keys must not be null, and concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._columns = [quoted(name) for name in StructType.fromDDL(schema).names]
        self._snapshot_every = snapshot_every
        self._storage = Storage(spark, path)

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest snapshot with subsequent changes."""
        snapshot_versions, change_versions = self._live_versions()
        changes_df = self._read(_CHANGES, change_versions)
        if len(change_versions) > 1:
            changes_df = get_latest_rows(changes_df, self.keys, ["version"])
        return self._apply(changes_df, self._read(_SNAPSHOTS, snapshot_versions))

    def upsert(
        self, df: DataFrame, version: int | None = None, deleted: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, and delete the keys for which ``deleted`` is true.

        Streaming callers pass their micro-batch ID as ``version``, which defaults to the next version number.
        """
        snapshot_versions, change_versions = self._live_versions()
        next_version = max(snapshot_versions + change_versions, default=-1) + 1
        if version is None:
            version = next_version
        elif version < next_version:
            # A replayed micro-batch must still be computed, or the streaming state would not advance.
            df.write.format("noop").mode("append").save()
            return
        changes_df = df.select(
            *self._columns,
            F.lit(False if deleted is None else deleted).alias("_deleted"),
        )
        if len(change_versions) + 1 < self._snapshot_every:
            self._write(_CHANGES, version, changes_df)
        else:
            snapshot_df = self._apply(materialize(changes_df), self.read())
            self._write(
                _SNAPSHOTS, version, snapshot_df.withColumn("_deleted", F.lit(False))
            )

    def _apply(self, changes_df: DataFrame, base_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti").select(
            *self._columns
        )
        return unchanged_df.union(
            changes_df.filter("NOT _deleted").select(*self._columns)
        )

    def _live_versions(self) -> tuple[list[int], list[int]]:
        """Return the latest committed snapshot version, if any, and the committed change versions after it."""
        committed_snapshots = (
            version
            for version in reversed(self._listed(_SNAPSHOTS))
            if self._is_complete(_SNAPSHOTS, version)
        )
        snapshot_versions = list(islice(committed_snapshots, 1))
        change_versions = [
            version
            for version in self._listed(_CHANGES)
            if version > max(snapshot_versions, default=-1)
        ]
        return snapshot_versions, [
            version
            for version in change_versions
            if self._is_complete(_CHANGES, version)
        ]

    def _listed(self, subdir: str) -> list[int]:
        names = self._storage.children(join_path(self.path, subdir))
        return sorted(
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )

    def _is_complete(self, subdir: str, version: int) -> bool:
        return self._storage.exists(
            join_path(self._folder(subdir, version), "_SUCCESS")
        )

    def _folder(self, subdir: str, version: int) -> str:
        return join_path(self.path, subdir, f"version={version}")

    def _read(self, subdir: str, versions: list[int]) -> DataFrame:
        schema = f"{self.schema}, _deleted boolean, version bigint"
        if not versions:
            return create_empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", join_path(self.path, subdir)
        )
        return reader.parquet(
            *[literal_path(self._folder(subdir, version)) for version in versions]
        )

    def _write(self, subdir: str, version: int, df: DataFrame) -> None:
        # Overwrite to clear any partial output from an interrupted write of the same version.
        df.write.option(_SUCCESS_MARKER_SETTING, True).parquet(
            self._folder(subdir, version), mode="overwrite"
        )
