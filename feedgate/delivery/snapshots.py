"""Verified byte-for-byte snapshots of files and directory trees under date-stamped names.

Spark tasks list the source, copy it to a staging directory and checksum both sides by byte range. The copy is
published only if all sizes and digests match. The digests are stored next to it as a manifest, so the snapshot can
be audited and restored after the source is deleted. Files are never parsed, so any format and layout is preserved.

Copying is delegated to the storage layer where possible: kernel copies between mounted directories, with one task
per byte range, and server-side copies within an object store. Data streams through tasks only between different stores.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedgate.errors import ConfigurationError, CopyMismatch
from feedgate.functions.paths import dated_copy_name
from feedgate.sources.file_trees import FileTree, list_tree, with_digests
from feedgate.sources.tables import create_empty_table
from feedgate.storage import CONTROL_PREFIX, Storage, join_path, literal_path
from feedgate.tasks import stores, trees
from feedgate.workspace import scratch_tables

RANGE_BYTES = 256 << 20

INTACT = "intact"
CHANGED = "changed"
MISSING = "missing"
UNEXPECTED = "unexpected"

_MANIFEST_PREFIX = f"{CONTROL_PREFIX}manifest-"
_RANGE_SCHEMA = "relative_path string, size_bytes bigint, start bigint, end bigint"


def snapshot_source(
    spark: SparkSession,
    source: str,
    archive: str,
    run_date: date,
    range_bytes: int = RANGE_BYTES,
) -> str:
    """Copy ``source`` to ``archive``, inserting ``_YYYYMMDD`` before the last dot in its name, and return the path.

    Directories are copied recursively, including hidden files, empty files and empty directories. A failed run
    publishes nothing and leaves any existing snapshot for that date intact. A successful run fully replaces that
    snapshot, which is moved aside rather than deleted. Raises :class:`CopyMismatch` if the source changed during
    the copy or the copy is corrupt.
    """
    source_storage = Storage(spark, source)
    archive_storage = Storage(spark, archive)
    if not source_storage.exists(source):
        raise ConfigurationError(f"The source {source} does not exist.")
    snapshot_name = dated_copy_name(spark, source_storage.uri(source), run_date)
    _require_copyable(
        source_storage.uri(source),
        join_path(archive_storage.uri(archive), snapshot_name),
    )
    with archive_storage.staging_folder(archive) as staging_dir, scratch_tables(spark):
        tree = list_tree(spark, source)
        ranges = tree.ranges(range_bytes)
        copy = join_path(staging_dir, "copy")
        manifest = join_path(staging_dir, "manifest")
        _copy_ranges(ranges, tree.root, copy)
        _verify(ranges.filter("size_bytes IS NOT NULL"), tree.root, copy, manifest)
        # Publish the manifest last so it acts as a commit marker on stores without atomic directory renames.
        archive_storage.swap_in(
            archive, {snapshot_name: copy, _MANIFEST_PREFIX + snapshot_name: manifest}
        )
    return join_path(archive, snapshot_name)


def read_manifest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the manifest: each file's ``relative_path``, ``size_bytes`` and ``sha256`` from ``start`` to ``end``.

    There is one row per byte range, so a file that fits in one range has a single whole-file digest. For a
    single-file snapshot, ``relative_path`` is empty.
    """
    storage = Storage(spark, snapshot)
    archive, _, snapshot_name = storage.uri(snapshot).rpartition("/")
    if not storage.exists(
        path := join_path(archive, _MANIFEST_PREFIX + snapshot_name, "ranges")
    ):
        raise ConfigurationError(
            f"{snapshot} has no manifest, so it is not a complete snapshot."
        )
    return spark.read.schema(f"{_RANGE_SCHEMA}, sha256 string").parquet(
        literal_path(path)
    )


def audit_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """Verify a snapshot against its manifest and return each file's ``relative_path`` and ``status``.

    The status is intact, changed, missing (``found_bytes`` is null) or unexpected (``recorded_bytes`` is null).
    """
    return _compare_to_manifest(read_manifest(spark, snapshot), snapshot)


def restore_snapshot(
    spark: SparkSession, snapshot: str, target: str, range_bytes: int = RANGE_BYTES
) -> str:
    """Copy a snapshot to ``target``, which must not exist yet, and return that path.

    The copy is verified against the manifest rather than the snapshot, so it matches the original source. If a file
    has since been modified, deleted or added, raises :class:`CopyMismatch` with its path and restores nothing.
    """
    manifest = read_manifest(spark, snapshot)
    snapshot_storage = Storage(spark, snapshot)
    target_storage = Storage(spark, target)
    if not snapshot_storage.exists(snapshot):
        raise ConfigurationError(f"Only the manifest of {snapshot} is left.")
    _require_copyable(snapshot_storage.uri(snapshot), target_storage.uri(target))
    with target_storage.writing(target, replace=False) as copy, scratch_tables(spark):
        tree = list_tree(spark, snapshot)
        _copy_ranges(tree.ranges(range_bytes), tree.root, copy)
        if (
            mismatch := _compare_to_manifest(manifest, copy)
            .filter(F.col("status") != INTACT)
            .orderBy("relative_path")
            .first()
        ):
            file_path = trees.join_relative_path(snapshot, mismatch.relative_path)
            raise CopyMismatch(
                f"{file_path} is {mismatch.status} against the manifest, so nothing was restored."
            )
    return target


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """List every file in every snapshot with its current ``size_bytes`` and ``content_sha256``."""
    tree = list_tree(spark, archive)
    files_df = tree.entries.dropna().filter(
        ~F.col("relative_path").startswith(CONTROL_PREFIX)
    )
    return with_digests(
        files_df.withColumn("path", F.concat(F.lit(f"{tree.root}/"), "relative_path"))
    ).selectExpr(
        "substring_index(relative_path, '/', 1) AS snapshot_name",
        "substr(relative_path, length(snapshot_name) + 2) AS relative_path",
        "size_bytes",
        "content_sha256",
    )


def _require_copyable(source: str, copy: str) -> None:
    source_prefix = join_path(source, "")
    copy_prefix = join_path(copy, "")
    if copy_prefix.startswith(source_prefix) or source_prefix.startswith(copy_prefix):
        raise ConfigurationError(
            f"{source} and its copy {copy} would lie within one another."
        )
    if not (stores.is_accessible(source) and stores.is_accessible(copy)):
        raise ConfigurationError(
            f"Arrow's file systems must be able to open {source} and {copy}."
        )


def _copy_ranges(ranges: DataFrame, source: str, copy: str) -> None:
    """Copy byte ranges to ``copy``, whose parent must be a staging directory because it also holds partial files."""
    copy_fn = partial(
        trees.copy_ranges,
        source_root=source,
        target_root=copy,
        drafts=copy.rpartition("/")[0],
    )
    ranges.mapInArrow(copy_fn, _RANGE_SCHEMA).write.format("noop").mode("append").save()


def _compare_to_manifest(manifest: DataFrame, root: str) -> DataFrame:
    """Return the status of every file that is found at or under ``root`` or listed in the manifest."""
    spark = manifest.sparkSession
    storage = Storage(manifest.sparkSession, root)
    empty_tree = FileTree(
        storage.uri(root),
        create_empty_table(spark, "relative_path string, size_bytes bigint"),
        0,
        0,
    )
    tree = list_tree(spark, root) if storage.exists(root) else empty_tree
    digests_df = _with_range_digests(
        manifest.repartition(tree.n_tasks(RANGE_BYTES)), found=tree.root
    )
    expected_df = digests_df.groupBy("relative_path").agg(
        F.max("size_bytes").alias("recorded_bytes"),
        F.expr(
            "every(found_size <=> size_bytes AND found_sha256 <=> sha256) AS is_same"
        ),
    )
    actual_df = tree.entries.selectExpr(
        "relative_path", "size_bytes AS found_bytes"
    ).dropna()
    status_expr = f"""CASE
        WHEN recorded_bytes IS NULL THEN '{UNEXPECTED}'
        WHEN found_bytes IS NULL THEN '{MISSING}'
        WHEN is_same THEN '{INTACT}'
        ELSE '{CHANGED}' END AS status"""
    joined_df = expected_df.join(actual_df, "relative_path", "full")
    return joined_df.selectExpr(
        "relative_path", status_expr, "recorded_bytes", "found_bytes"
    )


def _with_range_digests(ranges: DataFrame, **roots: str) -> DataFrame:
    digest_ddl = ", ".join(
        f"{name}_size bigint, {name}_sha256 string" for name in roots
    )
    return ranges.mapInArrow(
        partial(trees.digest_ranges, roots=roots),
        f"{ranges.schema.toDDL()}, {digest_ddl}",
    )


def _verify(ranges: DataFrame, source: str, copy: str, manifest: str) -> None:
    """Write the manifest, and raise unless the source and copy both have the listed sizes and matching digests."""
    match_condition = "source_size = size_bytes AND copy_size = size_bytes AND source_sha256 = copy_sha256"
    observation = Observation()
    digests_df = _with_range_digests(ranges, source=source, copy=copy)
    observed_df = digests_df.observe(
        observation, F.expr(f"min(if({match_condition}, NULL, relative_path)) AS first")
    )
    observed_df.selectExpr(*ranges.columns, "copy_sha256 AS sha256").write.parquet(
        join_path(manifest, "ranges")
    )
    if (first_mismatch := observation.get.get("first")) is not None:
        raise CopyMismatch(
            f"The copy of {trees.join_relative_path(source, first_mismatch)} differs from it, so no snapshot was made."
        )
