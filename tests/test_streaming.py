"""Tests for streaming jobs with split and out-of-order input, restarts and micro-batch replays."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedgate import NOT_NULL, Suite, report, workspace
from feedgate.contacts import BATCH_SUITE, ROW_SUITE
from feedgate.landing.file_checks import check_values
from feedgate.landing.rule_entries import read_datasets
from feedgate.sources.landing import LandingArea
from feedgate.sources.tables import SCHEMAS, read_table, stream_table
from feedgate.streaming.landed_files import LandedFileChecks, filter_lines_by_files
from feedgate.streaming.object_store import ExportOutcomes, StoreInventory
from feedgate.streaming.reports import LatestFailures, RunningReport, ViolationWindows
from feedgate.streaming.routing import StreamingFeeds, StreamingQuarantine
from feedgate.validation.quarantine import with_destination
from tests.support import contacts, create_df, collect_sorted, settings, write_text

NOON = datetime(2023, 8, 31, 12)
PART = "s3://outbound.invalid/feeds/a/part-0.csv"
FEED = "s3://outbound.invalid/feeds/a/feed.csv"


def drop_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a job killed right after writing its output."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


@pytest.fixture
def stream_through(spark, tmp_path):
    """Return a runner that restarts the job for each micro-batch and replays every batch except the last."""

    def run(job_factory, table, batches):
        for batch_index, batch_df in enumerate(batches):
            if batch_index:
                drop_last_commit(tmp_path / "job")
            batch_df.write.parquet(str(tmp_path / "inbox" / str(batch_index)))
            job = job_factory(str(tmp_path / "job"))
            job.catch_up(stream_table(spark, str(tmp_path / "inbox"), table))
        return job.read()

    return run


@pytest.fixture
def odd_contacts(spark, odd_folder):
    return read_table(spark, odd_folder, "contacts")


def split_by_key_hash(df, key):
    return [df.filter(f"pmod(hash({key}), 2) = {bucket}") for bucket in (1, 0)]


def create_events_df(spark, *rows):
    """Create an object_events DataFrame from (event_id, seconds after noon, operation, path, source_path) tuples."""
    event_rows = [
        (event_id, NOON + timedelta(seconds=seconds), NOON, *rest, 1)
        for event_id, seconds, *rest in rows
    ]
    return create_df(spark, event_rows, SCHEMAS["object_events"])


def test_running_report_matches_batch_report(spark, stream_through, odd_contacts):
    result_df = stream_through(
        lambda folder: RunningReport(spark, folder, BATCH_SUITE),
        "contacts",
        split_by_key_hash(odd_contacts, "row_id"),
    )
    assert collect_sorted(result_df) == collect_sorted(
        report(odd_contacts, BATCH_SUITE, ["dataset_name"])
    )


def test_long_running_job_uses_configured_state_partitions(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    input_dir.mkdir()
    job = RunningReport(spark, str(tmp_path / "job"), BATCH_SUITE)
    query = job.start(
        stream_table(spark, str(input_dir), "contacts"),
        every="100 milliseconds",
        state_partitions=2,
    )
    try:
        for batch_index, expected_status in enumerate(["failed", "passed"]):
            contacts(spark, [{}]).write.parquet(str(input_dir / str(batch_index)))
            query.processAllAvailable()
            assert (
                job.read().filter("check_name = 'min_rows'").first().status
                == expected_status
            )
    finally:
        query.stop()
    assert (
        len(list((tmp_path / "job" / "progress" / "state" / "0").glob("[0-9]*"))) == 2
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions


def test_quarantine_routes_each_row_exactly_once(spark, stream_through, odd_contacts):
    def create_job(folder):
        return StreamingQuarantine(spark, folder, ROW_SUITE, SCHEMAS["contacts"])

    routed_df = stream_through(
        create_job, "contacts", split_by_key_hash(odd_contacts, "row_id")
    )
    assert collect_sorted(routed_df) == collect_sorted(
        with_destination(odd_contacts, ROW_SUITE)
    )


def test_late_rows_are_counted_separately_regardless_of_age(spark, stream_through):
    old_timestamp = datetime(2023, 1, 1, 5, 59)
    first_batch = contacts(
        spark, [{"updated_at": NOON, "name": ""}, {"updated_at": None}]
    )
    second_batch = contacts(
        spark,
        [
            {"updated_at": old_timestamp, "name": ""},
            {
                "updated_at": old_timestamp,
                "landed_at": old_timestamp + timedelta(hours=48),
            },
        ],
    )
    windows_df = stream_through(
        lambda folder: ViolationWindows(spark, folder, ROW_SUITE),
        "contacts",
        [first_batch, second_batch],
    )
    assert collect_sorted(windows_df) == [
        ("north", datetime(2023, 1, 1), 1, 0, 1),
        ("north", NOON, 1, 1, 0),
    ]


def test_latest_failures_include_total_violation_count(spark, stream_through):
    contacts_df = contacts(
        spark,
        [
            {"name": None, "landed_at": NOON - timedelta(days=row_id // 2)}
            for row_id in range(30)
        ],
    )

    def create_job(folder):
        return LatestFailures(
            spark,
            folder,
            Suite.on_columns(NOT_NULL, ["name", "age"]),
            SCHEMAS["contacts"],
            size=3,
        )

    result_df = stream_through(
        create_job, "contacts", split_by_key_hash(contacts_df, "row_id")
    )
    assert collect_sorted(
        result_df.select("place", "record.row_id", "violation_count")
    ) == [(1, 1, 30), (2, 0, 30), (3, 3, 30)]


def test_each_landed_file_is_logged_exactly_once(spark, stream_through, odd_folder):
    area = LandingArea.open(spark, odd_folder)
    datasets_df = read_datasets(spark, odd_folder)
    log_df = stream_through(
        lambda folder: LandedFileChecks(spark, folder, area.lines, datasets_df),
        "csv_files",
        split_by_key_hash(area.files, "file_id"),
    )
    assert collect_sorted(log_df) == collect_sorted(check_values(area, datasets_df))


def test_late_events_do_not_override_newer_inventory_state(spark, stream_through):
    first_batch = create_events_df(
        spark,
        (1, 9, "delete", "gone", None),
        (2, 9, "put", "kept", None),
        (3, 0, "put", "removed", None),
    )
    second_batch = create_events_df(
        spark,
        (4, 0, "put", "gone", None),
        (5, 0, "delete", "kept", None),
        (2, 9, "put", "kept", None),
        (0, 9, "copy", "kept", "x"),
        (6, 0, "delete", "removed", None),
    )
    inventory_df = stream_through(
        lambda folder: StoreInventory(spark, folder),
        "object_events",
        [first_batch, second_batch],
    )
    assert collect_sorted(inventory_df.select("path", "event_id", "write_count")) == [
        ("kept", 2, 2)
    ]


def test_exports_are_matched_regardless_of_arrival_order(spark, stream_through):
    batches = [
        create_events_df(
            spark,
            (1, 0, "put", PART, None),
            (20, 2600, "copy", FEED, PART),
            (3, 5000, "put", PART, None),
        ),
        create_events_df(
            spark,
            (10, 600, "copy", FEED, PART),
            (2, 2000, "put", PART, None),
            (30, 5600.5, "copy", FEED, PART),
        ),
        create_events_df(
            spark, (11, 1.9, "copy", FEED, PART), (1, 0, "put", PART, None)
        ),
    ]
    outcomes_df = stream_through(
        lambda folder: ExportOutcomes(spark, folder), "object_events", batches
    )
    assert collect_sorted(outcomes_df.drop("path")) == [
        (1, "delivered", 11, 1),
        (2, "delivered", 20, 600),
        (3, "unfinished", None, None),
    ]


def test_csv_files_are_appended_to_dated_feeds_exactly_once(spark, tmp_path):
    def create_job():
        return StreamingFeeds(spark, str(tmp_path / "job"), ["Id", "At", "Note"], "At")

    assert create_job().read().count() == 0
    write_text(
        tmp_path / "inbox" / "b.csv",
        'Id,At,Note\n007,2023-08-31 23:59:59," a|\nb "\n2,soon,x\n',
    )
    create_job().catch_up(create_job().watch(str(tmp_path / "inbox")))
    drop_last_commit(tmp_path / "job")
    late_file = write_text(
        tmp_path / "inbox" / "a.csv", "Id,At,Note\n3,2023-08-31T01:00:00, \n"
    )
    os.utime(late_file, (10**9, 10**9))
    create_job().catch_up(create_job().watch(str(tmp_path / "inbox")))
    assert collect_sorted(create_job().read().drop("At")) == [
        ("007", "a|\nb", "20230831"),
        ("2", "x", None),
        ("3", None, "20230831"),
    ]


def test_single_old_file_does_not_widen_scan_range(spark):
    lines_df = spark.range(100_000).selectExpr("id AS file_id", "0L AS line_no")
    fail_on_read_df = lines_df.withColumn(
        "line_no", F.expr("if(file_id BETWEEN 10 AND 99000, raise_error('read'), 0L)")
    )
    new_files_df = create_df(spark, [(3,), (99_990,), (99_995,)], "file_id bigint")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted(filter_lines_by_files(new_files_df, fail_on_read_df)) == [
            (3, 0),
            (99_990, 0),
            (99_995, 0),
        ]


def test_late_event_reads_only_its_day_partition_and_cleans_up_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    seconds_per_day = 86_400
    shared_dir = tmp_path / "shared"
    # Use an isolated directory, since other sessions may be writing to the configured one.
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(shared_dir))
    job = ExportOutcomes(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    create_events_df(
        spark, *((i, i * seconds_per_day, "put", PART, None) for i in range(3))
    ).write.parquet(f"{input_dir}/1")
    job.catch_up(stream_table(spark, input_dir, "object_events"))
    # Corrupt the middle day's partition so that the test fails if it is read.
    for part_file in (tmp_path / "job" / "steps" / "day=2023-09-01").rglob("part-*"):
        part_file.write_text("made-up damage")
    create_events_df(
        spark,
        (7, 5, "copy", FEED, PART),
        (8, 2 * seconds_per_day + 9, "copy", FEED, PART),
    ).write.parquet(f"{input_dir}/2")
    job.catch_up(stream_table(spark, input_dir, "object_events"))
    assert collect_sorted(job.read().select("event_id", "wait_seconds")) == [
        (0, 5),
        (1, None),
        (2, 9),
    ]
    assert list(shared_dir.iterdir()) == []


def test_inventory_uses_rocksdb_state_store_without_changing_session_config(
    spark, tmp_path
):
    create_events_df(spark, (1, 0, "put", PART, None)).write.parquet(
        str(tmp_path / "inbox")
    )
    job = StoreInventory(spark, str(tmp_path / "job"))
    job.catch_up(
        stream_table(spark, str(tmp_path / "inbox"), "object_events"),
        state_partitions=1,
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job" / "progress" / "offsets" / "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
