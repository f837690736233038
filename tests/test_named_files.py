"""Tests for writing named output files from Spark part files with each of the three merge strategies."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from feedgate.sinks import lines
from feedgate.sinks.lines import write_line_files, write_line_folders
from feedgate.tasks import renames, stores
from feedgate.workspace import session_settings
from tests.support import create_df, read_visible_files, write_text

# Hadoop's local file system without checksums. Unlike the default one, it supports concat.
CONCAT_FS_SETTINGS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def test_staging_creates_no_per_file_directories_or_checksums(
    spark, tmp_path, monkeypatch
):
    staged_paths, original_rename = [], lines._rename
    monkeypatch.setattr(
        lines,
        "_rename",
        lambda *args: staged_paths.extend(tmp_path.rglob("*"))
        or original_rename(*args),
    )
    outputs_df = spark.range(200).selectExpr(
        "id AS file_id", f"'file:{tmp_path}/' || id AS path"
    )
    lines_df = spark.range(600).selectExpr("id % 200 AS file_id", "id AS line_no")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        write_line_files(
            outputs_df,
            lines_df,
            F.expr("if(line_no < 400, string(line_no), NULL)"),
            str(tmp_path),
        )
    assert read_visible_files(tmp_path) == {
        f"{file_id}": b"%d\n%d\n\n" % (file_id, file_id + 200) for file_id in range(200)
    }
    assert 200 < len(staged_paths) <= 200 + lines._get_parallelism(spark) + 2


def test_large_output_is_split_into_ordered_part_files(spark, tmp_path):
    outputs_df = create_df(
        spark, [(1, f"file:{tmp_path}/feed")], "file_id bigint, path string"
    )
    lines_df = spark.range(5000).selectExpr("1L AS file_id", "id AS line_no")
    write_line_folders(
        outputs_df,
        lines_df,
        F.expr("string(line_no)"),
        str(tmp_path),
        lines_per_part=100,
    )
    part_files = read_visible_files(tmp_path / "feed")
    assert len(part_files) > 4 and b"".join(part_files.values()).split() == [
        b"%d" % line_no for line_no in range(5000)
    ]


@pytest.mark.parametrize("is_atomic", [True, False])
def test_rename_tasks_are_idempotent(tmp_path, monkeypatch, is_atomic):
    monkeypatch.setattr(stores, "renames_atomically", lambda _: is_atomic)
    for name in ("file", "folder/part-0", "folder/part-1"):
        write_text(tmp_path / "_staging" / name, name)
    for task, name in [
        (renames.rename_files, "file"),
        (renames.rename_folders, "folder"),
    ] * 2:
        rename_batch = pa.record_batch(
            {
                "staged": [f"file:{tmp_path}/_staging/{name}"],
                "path": [f"file:{tmp_path}/{name}"],
            }
        )
        list(task([rename_batch], f"file:{tmp_path}/_staging"))
    assert read_visible_files(tmp_path) == {
        name: name.encode() for name in ("file", "folder/part-0", "folder/part-1")
    }
    assert (tmp_path / "folder" / "_SUCCESS").exists()
