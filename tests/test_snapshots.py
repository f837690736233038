"""Tests that snapshots are either byte-identical to their source or never published. All test files are synthetic."""

import errno
import hashlib
import os
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from feedgate import (
    ConfigurationError,
    CopyMismatch,
    DestinationExists,
    audit_snapshot,
    read_manifest,
    restore_snapshot,
    snapshot_source,
)
from feedgate.delivery import snapshots
from feedgate.sources.file_trees import list_tree
from feedgate.tasks import stores, trees
from tests.support import collect_sorted, write_text

DAY = date(2023, 8, 31)
TREE = {
    "x.csv": b'a,b\n1,"say ""hi"" ok"\n',
    "late/y.csv": b"a;b\r\nragged",
    "branch=007/x.csv": b"a,b\n1,2\n",
    "deep/er/é [1] 100%:+.csv.gz": b"\x1f\x8bnot really compressed",
    "_SUCCESS": b"",
    ".hidden/.x.csv.crc": b"\x00",
    "large.bin": random.Random(0).randbytes(10_001),
    "empty folder": None,
}


def write_tree(root, tree):
    for name, content in tree.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).mkdir() if content is None else (root / name).write_bytes(content)
    return str(root)


def read_tree(root):
    """Map each relative path under root to its file bytes, or to None for an empty directory."""
    leaf_paths = (
        path
        for path in Path(root).rglob("*")
        if path.is_file() or not any(path.iterdir())
    )
    return {
        str(path.relative_to(root)): path.read_bytes() if path.is_file() else None
        for path in leaf_paths
    }


def test_snapshot_copies_tree_byte_for_byte_and_writes_manifest(spark, tmp_path):
    source = write_tree(tmp_path / "in.v2", TREE)
    path = snapshot_source(
        spark, f"{source}/", f"{tmp_path}/archive/", DAY, range_bytes=1000
    )
    assert path == f"{tmp_path}/archive/in_20230831.v2"
    assert read_tree(path) == read_tree(source) == TREE
    expected = [
        (
            name,
            len(content),
            start,
            min(start + 1000, len(content)),
            hashlib.sha256(content[start:][:1000]).hexdigest(),
        )
        for name, content in TREE.items()
        if content is not None
        for start in range(0, max(len(content), 1), 1000)
    ]
    assert sorted(map(tuple, read_manifest(spark, path).collect())) == sorted(expected)


def test_rerun_fully_overwrites_only_same_day_snapshot(spark, tmp_path):
    archive = str(tmp_path / "archive")
    first_source = write_tree(
        tmp_path / "first" / "in", {"gone/a": b"1", "b": b"long before"}
    )
    second_source = write_tree(tmp_path / "second" / "in", {"b": b"2"})
    previous_day_path = snapshot_source(spark, first_source, archive, date(2023, 8, 30))
    for source in (first_source, second_source):
        path = snapshot_source(spark, source, archive, DAY)
    assert (read_tree(path), read_tree(previous_day_path)) == (
        {"b": b"2"},
        read_tree(first_source),
    )
    assert collect_sorted(
        read_manifest(spark, path).select("relative_path", "size_bytes")
    ) == [("b", 1)]


@pytest.mark.parametrize("size", [0, 10_001])
def test_snapshot_of_single_file(spark, tmp_path, size):
    content = random.Random(size).randbytes(size)
    (tmp_path / "a.csv.gz").write_bytes(content)
    path = snapshot_source(
        spark, str(tmp_path / "a.csv.gz"), str(tmp_path), DAY, range_bytes=1000
    )
    assert (
        path == f"{tmp_path}/a.csv_20230831.gz" and Path(path).read_bytes() == content
    )


def test_snapshot_of_empty_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    path = snapshot_source(spark, str(tmp_path / "in"), str(tmp_path / "archive"), DAY)
    assert os.listdir(path) == [] and audit_snapshot(spark, path).count() == 0


@pytest.mark.parametrize("fault", ["a flipped byte", "a lost file", "a growing source"])
def test_mismatched_copy_is_not_published_and_retry_succeeds(
    spark, tmp_path, monkeypatch, fault
):
    source = write_tree(tmp_path / "in", {"a": b"1", "b": b"2"})
    archive = tmp_path / "archive"
    if fault == "a lost file":
        snapshot_source(spark, source, str(archive), DAY)
    archive_before = read_tree(archive)
    original_verify = snapshots._verify

    def inject_fault_and_verify(ranges, root, copy_root, manifest):
        file = Path(
            (root if fault == "a growing source" else copy_root).removeprefix("file:"),
            "b",
        )
        (
            file.unlink()
            if fault == "a lost file"
            else file.write_bytes(b"3" if fault == "a flipped byte" else b"22")
        )
        original_verify(ranges, root, copy_root, manifest)

    with monkeypatch.context() as patch, pytest.raises(
        CopyMismatch, match="in/b differs"
    ):
        patch.setattr(snapshots, "_verify", inject_fault_and_verify)
        snapshot_source(spark, source, str(archive), DAY)
    assert read_tree(archive) == archive_before
    assert read_tree(snapshot_source(spark, source, str(archive), DAY)) == read_tree(
        source
    )


def test_audit_reports_changed_missing_and_unexpected_files(spark, tmp_path):
    path = Path(
        snapshot_source(
            spark,
            write_tree(tmp_path / "in", TREE),
            str(tmp_path / "archive"),
            DAY,
            1000,
        )
    )
    write_tree(
        path,
        {
            "large.bin": TREE["large.bin"][:-1] + b"!",
            "_SUCCESS": b"more",
            "late/new": b"",
        },
    )
    (path / "x.csv").unlink()
    audit_df = audit_snapshot(spark, str(path))
    assert collect_sorted(audit_df.filter("status != 'intact'")) == [
        ("_SUCCESS", "changed", 0, 4),
        ("large.bin", "changed", 10_001, 10_001),
        ("late/new", "unexpected", None, 0),
        ("x.csv", "missing", 22, None),
    ]
    assert audit_df.filter("status = 'intact'").count() == 4


def test_restore_reproduces_source_or_fails_without_partial_output(spark, tmp_path):
    path = Path(
        snapshot_source(
            spark,
            write_tree(tmp_path / "in", TREE),
            str(tmp_path / "archive"),
            DAY,
            4000,
        )
    )
    target = tmp_path / "back" / "in"
    faults = [
        ("large.bin", TREE["large.bin"][:-1] + b"!", "changed"),
        ("x.csv", None, "missing"),
    ]
    for name, content, status in [*faults, ("late/new", b"", "unexpected")]:
        (
            (path / name).unlink()
            if content is None
            else (path / name).write_bytes(content)
        )
        with pytest.raises(CopyMismatch, match=f"{name} is {status}"):
            restore_snapshot(spark, str(path), str(target))
        assert os.listdir(target.parent) == []
        (
            (path / name).write_bytes(TREE[name])
            if name in TREE
            else (path / name).unlink()
        )
    assert (
        read_tree(restore_snapshot(spark, str(path), str(target), range_bytes=3000))
        == TREE
    )
    with pytest.raises(DestinationExists):
        restore_snapshot(spark, str(path), str(target))
    with pytest.raises(ConfigurationError, match="within one another"):
        restore_snapshot(spark, str(path), str(path / "again"))


def test_rejects_invalid_sources(spark, tmp_path):
    source = write_tree(tmp_path / "in", {"a": b""})
    for args in ((f"{source}/absent", str(tmp_path)), (source, f"{source}/archive")):
        with pytest.raises(ConfigurationError):
            snapshot_source(spark, *args, DAY)
    with pytest.raises(ConfigurationError, match="no manifest"):
        audit_snapshot(spark, source)
    os.mkfifo(tmp_path / "in" / "pipe")
    with pytest.raises(Exception, match="neither a file nor a folder"):
        snapshot_source(spark, source, str(tmp_path / "archive"), DAY)


def test_wide_tree_and_large_file_are_distributed_across_tasks(spark, tmp_path):
    files = {f"{a}/{b}/file": b"x" for a in range(6) for b in range(6)} | {
        "large": bytes(100_000)
    }
    tree = list_tree(spark, write_tree(tmp_path, files), entries_per_task=4)
    assert collect_sorted(tree.entries.dropna()) == sorted(
        (name, len(content)) for name, content in files.items()
    )
    assert (tree.n_entries, tree.n_bytes) == (tree.entries.count(), 100_036)
    range_partitions = (
        tree.ranges(1000).select("relative_path", F.spark_partition_id()).collect()
    )
    assert (
        len(
            {partition_id for name, partition_id in range_partitions if name == "large"}
        )
        > 50
    )


def test_small_files_are_opened_once_and_parent_directory_is_created_once(
    tmp_path, monkeypatch
):
    tree = {"in/a": b"1", "in/b": b"2", "in/c": b""}
    created_folders = []
    original_make_folder = stores.make_folder
    monkeypatch.setattr(
        stores,
        "make_folder",
        lambda folder: created_folders.append(folder) or original_make_folder(folder),
    )
    monkeypatch.setattr(
        stores,
        "read_chunks",
        lambda *_: pytest.fail("The kernel has copied all of the file."),
    )
    ranges = pa.record_batch(
        {
            "relative_path": list(tree),
            "size_bytes": [1, 1, 0],
            "start": [0] * 3,
            "end": [1, 1, 0],
        }
    )
    source = write_tree(tmp_path / "source", tree)
    target = tmp_path / "copy"
    list(
        trees.copy_ranges(
            [ranges], f"file:{source}", f"file:{target}", f"file:{tmp_path}"
        )
    )
    assert read_tree(target) == tree and created_folders == [f"file:{target}/in"]


def run_copy_range(tmp_path, source_root, target_root):
    write_text(tmp_path / "in", "0123456789")
    ranges = {
        "relative_path": ["", ""],
        "size_bytes": [10, 10],
        "start": [6, 0],
        "end": [10, 6],
    }
    list(
        trees.copy_ranges(
            [pa.record_batch(ranges)] * 2,
            f"{source_root}/in",
            f"{target_root}/out",
            target_root,
        )
    )
    return (tmp_path / "out").read_text()


@pytest.fixture
def bucket(tmp_path, monkeypatch):
    """Mock an object store with a single bucket backed by tmp_path, and return the bucket URI."""
    store = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
    monkeypatch.setitem(stores._file_system_cache, "s3://b/", (store, str(tmp_path)))
    return "s3a://b"


@pytest.mark.parametrize("is_mounted", [True, False])
def test_copy_within_same_store_does_not_stream_through_task(
    tmp_path, monkeypatch, bucket, is_mounted
):
    streamed_chunks = []
    original_read_chunks = stores.read_chunks
    monkeypatch.setattr(
        stores,
        "read_chunks",
        lambda *args: streamed_chunks.extend(original_read_chunks(*args)) or [],
    )
    root = f"file:{tmp_path}" if is_mounted else bucket
    assert (
        run_copy_range(tmp_path, root, root) == "0123456789" and streamed_chunks == []
    )


@pytest.mark.parametrize(
    "stores_of", ["mount to mount", "mount to bucket", "bucket to mount"]
)
def test_copy_falls_back_to_streaming_across_stores(
    tmp_path, monkeypatch, bucket, stores_of
):
    def raise_cross_device_error(*_):
        raise OSError(errno.EXDEV, "These are different mounts.")

    monkeypatch.setattr(os, "copy_file_range", raise_cross_device_error, raising=False)
    roots = [
        bucket if store_type == "bucket" else f"file:{tmp_path}"
        for store_type in stores_of.split(" to ")
    ]
    assert run_copy_range(tmp_path, *roots) == "0123456789"
