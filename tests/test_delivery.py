"""Tests for the output that delivery jobs write to storage, including on reruns."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest

from feedgate import ConfigurationError, DestinationExists, LandingArea, redelimit_csv
from feedgate.contacts import BATCH_SUITE, ROW_SUITE
from feedgate.delivery import redelimit
from feedgate.delivery.archive import archive_landed_files
from feedgate.delivery.current_records import CurrentContacts
from feedgate.delivery.daily_feeds import DailyFeeds
from feedgate.delivery.reconciliation import reconcile
from feedgate.delivery.redelimit import LandedFeeds
from feedgate.delivery.sound_batches import deliver_valid_batches
from feedgate.delivery.table_feeds import deliver_by_year
from feedgate.monitoring.daily import ReportHistory
from feedgate.sinks import lines
from feedgate.tasks import line_parts, renames, stores
from feedgate.validation.corrections import TrackedQuarantine
from feedgate.validation.quarantine import split_rows
from tests.support import (
    contacts,
    read_feed_lines,
    create_df,
    create_landing_area,
    collect_sorted,
    read_visible_files,
    write_text,
)

DAY = date(2023, 8, 31)


def test_redelimit_preserves_numeric_strings_and_rejects_existing_destination(
    spark, tmp_path
):
    source = write_text(
        tmp_path / "in" / "codes.csv", 'code,note\n007," a,b "\n1.50,x|y\n'
    )
    path = redelimit_csv(spark, source, f"{tmp_path}/out/", DAY)
    assert path == f"{tmp_path}/out/codes_20230831.csv"
    assert read_feed_lines(path) == ["007|a,b", '1.50|"x|y"']
    with pytest.raises(DestinationExists):
        redelimit_csv(spark, source, f"{tmp_path}/out", DAY)


@pytest.mark.parametrize("multiline", [True, False])
def test_redelimit_drops_extra_values_only_when_requested(spark, tmp_path, multiline):
    valid_source = write_text(tmp_path / "harmless.csv", "a,b\nshort\n1,2,\n")
    assert read_feed_lines(
        redelimit_csv(spark, valid_source, str(tmp_path), DAY, multiline=multiline)
    ) == ["1|2", "short|"]
    source = write_text(tmp_path / "long.csv", "a,b\n1,,LOST\n")
    with pytest.raises(Exception, match="more values than its header: 1,,LOST"):
        redelimit_csv(spark, source, str(tmp_path), DAY, multiline=multiline)
    assert not (tmp_path / "long_20230831.csv").exists()
    assert read_feed_lines(
        redelimit_csv(spark, source, str(tmp_path), DAY, drop_surplus=True)
    ) == ["1|"]


def test_empty_source_produces_empty_feed(spark, tmp_path):
    path = redelimit_csv(spark, write_text(tmp_path / "in.csv", ""), str(tmp_path), DAY)
    assert list(read_visible_files(path).values()) == [b""]


def test_partition_columns_are_opt_in_and_read_as_strings(spark, tmp_path):
    source = str(tmp_path / "in.csv")
    write_text(tmp_path / "in.csv" / "branch=007" / "a=9" / "x.csv", "a,b\n1,2\n")
    write_text(tmp_path / "in.csv" / "y.csv", "a,b\n3,4\n")
    assert read_feed_lines(
        redelimit_csv(spark, source, str(tmp_path / "plain"), DAY)
    ) == ["1|2", "3|4"]
    feed_with_branch = redelimit_csv(
        spark, source, str(tmp_path / "asked"), DAY, folder_columns=["branch"]
    )
    assert read_feed_lines(feed_with_branch) == ["1|2|007", "3|4|"]
    with pytest.raises(ConfigurationError, match="already have the column a"):
        redelimit_csv(spark, source, str(tmp_path / "clash"), DAY, folder_columns=["a"])


def test_row_with_changed_year_appears_only_in_new_file(spark, tmp_path):
    write_text(tmp_path / "others_1999.csv", "keep")
    for day in (date(1999, 1, 1), None, date(2000, 1, 1)):
        deliver_by_year(
            create_df(spark, [(1, day)], "id int, day date"),
            "day",
            "accounts",
            str(tmp_path),
        )
    assert read_visible_files(tmp_path) == {
        "accounts_2000.csv": b"1|2000-01-01\n",
        "others_1999.csv": b"keep",
    }


def test_rerun_removes_feed_of_newly_held_batch(spark, tmp_path):
    for name in ("Ann", None):
        df = contacts(
            spark,
            [{}, {"name": name}, {"dataset_name": "south"}, {"dataset_name": "south"}],
        )
        deliver_valid_batches(
            df, BATCH_SUITE, str(tmp_path / "feeds"), str(tmp_path), DAY, replace=True
        )
    assert {name.split("/")[0] for name in read_visible_files(tmp_path / "feeds")} == {
        "south_20230831.csv"
    }


def test_quarantined_rows_are_resolved_by_strictly_later_rows_regardless_of_load_order(
    spark, tmp_path
):
    def make_row(row_id, offset_seconds, **fields):
        landed_at = datetime(2023, 8, 1) + timedelta(seconds=offset_seconds)
        return {"row_id": row_id, "account_no": "a", "landed_at": landed_at} | fields

    early_rows = [
        make_row(1, 0, name=""),
        make_row(2, 0),
        make_row(3, 0, name=None, account_no=""),
        make_row(4, 0, age="x", account_no="b"),
    ]
    late_rows = [
        make_row(6, 1.9),
        make_row(5, 1.9),
        make_row(7, 1.9, age=None),
        make_row(8, 5, account_no="b", dataset_name="south"),
    ]
    quarantine = TrackedQuarantine(spark, str(tmp_path))
    for rows in (late_rows, early_rows):
        quarantine.load(contacts(spark, rows))
    assert collect_sorted(quarantine.read().drop("dataset_name", "account_no")) == [
        (1, "corrected", 5, 1),
        (3, "keyless", None, None),
        (4, "open", None, None),
        (7, "open", None, None),
    ]


def read_feed_contents(destination):
    return {
        name.partition("/part-")[0]: content
        for name, content in read_visible_files(destination).items()
    }


def test_landed_feeds_are_never_overwritten(spark, tmp_path):
    area = create_landing_area(
        spark,
        {
            "a/x.csv": ["h", "early"],
            "b/x.csv": ["h,i", ' "q",a|b,extra', "short"],
            "c/y.csv": [],
        },
    )
    feeds = LandedFeeds(spark, str(tmp_path))
    assert (
        feeds.deliver(LandingArea(area.files.filter("file_id > 1"), area.lines)).count()
        == 0
    )
    assert collect_sorted(feeds.deliver(area)) == [(1, "x_20230831.csv", 2)]
    assert read_feed_contents(tmp_path) == {
        "x_20230831.csv": b'"\\"q\\""|"a|b"\nshort|\n',
        "y_20230831.csv": b"",
    }
    assert len(list(tmp_path.glob("*.csv/_SUCCESS"))) == 2
    assert collect_sorted(feeds.read()) == [
        ("x_20230831.csv", 2, ['"q"', "a|b"]),
        ("x_20230831.csv", 2, ["short", None]),
    ]


@pytest.mark.parametrize(
    "stopped", ["while writing", "while moving parts", "after publishing"]
)
def test_landed_feeds_preserve_other_folders_and_resume_interrupted_run(
    spark, tmp_path, monkeypatch, stopped
):
    module, func_name = (
        (lines, "_stage")
        if stopped == "while writing"
        else (redelimit, "write_line_folders")
    )
    original_func = getattr(module, func_name)

    def call_then_interrupt(*args):
        original_func(*args)
        raise InterruptedError

    write_text(tmp_path / "taken_20230831.csv" / "part-00000.csv", "keep")
    area = create_landing_area(
        spark, {"taken.csv": ["h", "new"], "free.csv": ["h", "1"]}
    )
    expected_feeds = {"free_20230831.csv": b"1\n", "taken_20230831.csv": b"keep"}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, func_name, call_then_interrupt)
        LandedFeeds(spark, str(tmp_path)).deliver(area)
    assert read_feed_contents(tmp_path) == (
        {"taken_20230831.csv": b"keep"}
        if stopped == "while writing"
        else expected_feeds
    )
    success_marker = tmp_path / "free_20230831.csv" / "_SUCCESS"
    files_before = read_visible_files(tmp_path)
    if stopped == "while moving parts":
        success_marker.unlink()
    feeds = LandedFeeds(spark, str(tmp_path))
    assert collect_sorted(feeds.deliver(area)) == [(1, "taken_20230831.csv", None)]
    assert read_feed_contents(tmp_path) == expected_feeds and success_marker.exists()
    assert (read_visible_files(tmp_path) == files_before) == (
        stopped == "after publishing"
    )
    assert collect_sorted(feeds.read()) == [("free_20230831.csv", 2, ["1"])]


def test_landed_feeds_are_listed_and_read_on_executors(spark, tmp_path):
    feeds = LandedFeeds(spark, str(tmp_path / "out"))
    assert feeds.read().count() == 0
    feeds.deliver(
        create_landing_area(
            spark,
            {"_a [1].csv": ["h", "1", '""', "1"], ".b": ["h,i", "é,x|y"], "c": ["h"]},
        )
    )
    write_text(tmp_path / "out" / ".b" / "notes.csv", "no part\n")
    write_text(
        tmp_path / "out" / ".b" / "part-deeper.csv" / "part-00000.csv", "no part\n"
    )
    records_df = feeds.read()
    assert collect_sorted(records_df) == [(".b", 2, ["é", "x|y"])] + [
        ("_a [1]_20230831.csv", 1, [v]) for v in ("1", "1", None)
    ]
    assert not [path for path in records_df.inputFiles() if path.endswith(".csv")]


@pytest.mark.parametrize(
    "text", ["", "\n", "a\r\n\nlonger than a chunk é\nb\n", "a\nunfinished"]
)
def test_read_parts_preserves_lines_across_chunk_boundaries(
    tmp_path, monkeypatch, text
):
    monkeypatch.setattr(stores, "CHUNK_BYTES", 3)
    parts = pa.record_batch(
        {"part": [f"file:{write_text(tmp_path / 'part-0.csv', text)}"]}
    )
    chunks = [
        chunk
        for batch in line_parts.read_parts([parts])
        for chunk in batch["text"].to_pylist()
    ]
    actual_lines = [line for chunk in chunks for line in chunk.decode().split("\n")]
    assert actual_lines == (text.removesuffix("\n").split("\n") if text else [])


def test_rename_files_creates_archive_folder_only_once(tmp_path, monkeypatch):
    created_folders = []
    make_folder = stores.make_folder
    monkeypatch.setattr(
        stores,
        "make_folder",
        lambda folder: created_folders.append(folder) or make_folder(folder),
    )
    staged_uris = [
        f"file:{write_text(tmp_path / '_staging' / name, name)}" for name in "abc"
    ]
    moves = pa.record_batch(
        {
            "staged": staged_uris,
            "path": [f"file:{tmp_path}/archive/{name}" for name in "abc"],
        }
    )
    list(renames.rename_files([moves], f"file:{tmp_path}/_staging"))
    assert read_visible_files(tmp_path / "archive") == {"a": b"a", "b": b"b", "c": b"c"}
    assert created_folders == [f"file:{tmp_path}/archive"]


def test_archiving_is_idempotent(spark, tmp_path):
    area = create_landing_area(
        spark, {"a/x.csv": ["old"], "b/x.csv": ["\ufeffh", "", '"open'], "README": []}
    )
    for _ in range(2):
        archive_landed_files(area, str(tmp_path))
        assert {path.name: path.read_text("utf-8") for path in tmp_path.iterdir()} == {
            "x_20230831.csv": '\ufeffh\n\n"open\n',
            "README_20230831": "",
        }


def test_backfill_resumes_without_rewriting_completed_feeds(spark, tmp_path):
    df = contacts(
        spark, [{"landed_at": datetime(2023, 8, day, 12)} for day in (1, 1, 2, 2, 4)]
    )

    def make_feeds():
        return DailyFeeds(spark, str(tmp_path), "people", ["row_id"])

    assert make_feeds().deliver(df, before=date(2023, 8, 2)) == ["people_20230801.csv"]
    make_feeds().write_unfinished(df.filter("row_id = 2"))
    assert collect_sorted(make_feeds().control_totals("row_id bigint", "row_id")) == [
        ("people_20230801.csv", 2, 2, 0, 1, 1),
        ("people_20230802.csv", 1, 1, 2, 2, None),
    ]
    completed_files = read_visible_files(tmp_path / "people_20230801.csv")
    assert make_feeds().deliver(df) == ["people_20230802.csv", "people_20230804.csv"]
    assert make_feeds().deliver(df) == []
    assert read_visible_files(tmp_path / "people_20230801.csv") == completed_files
    assert read_feed_lines(tmp_path) == list("01234")
    assert list(make_feeds().finished().values()) == [1, 2, 2]


def test_held_batches_are_listed_with_their_failed_checks(spark, tmp_path):
    df = contacts(
        spark,
        [
            {},
            {},
            {"batch_id": 2, "age": "x"},
            {"dataset_name": "south"},
            {"dataset_name": "south", "name": ""},
        ],
    )
    deliver_valid_batches(df, BATCH_SUITE, str(tmp_path / "feeds"), str(tmp_path), DAY)
    assert [path.name for path in (tmp_path / "feeds").iterdir()] == [
        "north_20230831.csv"
    ]
    assert [line.split("|")[:3] for line in read_feed_lines(tmp_path / "feeds")] == [
        ["0", "north", "1"],
        ["1", "north", "1"],
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "held_20230831")).select(
            "dataset_name", "batch_id", "check_name"
        )
    ) == [
        ("north", 2, "min_rows"),
        ("north", 2, "numeric_values"),
        ("south", 1, "mandatory_values"),
    ]


def test_rerun_with_valid_rows_clears_quarantine(spark, tmp_path):
    split_rows(contacts(spark, [{"name": None}]), ROW_SUITE, str(tmp_path))
    assert collect_sorted(
        split_rows(contacts(spark, [{}]), ROW_SUITE, str(tmp_path)).select(
            "destination"
        )
    ) == [("accepted",)]


def test_merge_writes_only_changes_and_quarantines_invalid_rows(spark, tmp_path):
    newer = datetime(2023, 8, 2)
    older = datetime(2023, 8, 1)
    first_df = contacts(
        spark,
        [
            {"account_no": "a", "updated_at": newer},
            {"account_no": "b"},
            {"account_no": ""},
        ],
    )
    late_df = contacts(
        spark,
        [
            {"row_id": 7, "account_no": "a", "updated_at": older},
            {"row_id": 8, "account_no": "b"},
        ],
    )
    current_contacts = CurrentContacts(spark, str(tmp_path))
    for load_df, load_name in (
        (first_df, "first"),
        (late_df, "late"),
        (first_df, "first"),
    ):
        current_contacts.merge(load_df, load_name)
    assert collect_sorted(current_contacts.read().select("account_no", "row_id")) == [
        ("a", 0),
        ("b", 8),
    ]
    assert [
        spark.read.parquet(str(path)).count()
        for path in sorted(Path(tmp_path, "current/changes").iterdir())
    ] == [2, 1, 0]
    rejected_df = spark.read.parquet(str(tmp_path / "set_aside")).select(
        "load", "reasons"
    )
    assert collect_sorted(rejected_df) == [("first", "account_no_mandatory_values")]


def test_report_history_replaces_only_revalidated_results(spark, tmp_path):
    history = ReportHistory(spark, str(tmp_path))
    history.record(
        contacts(spark, [{"name": None}, {"dataset_name": "south", "name": None}]),
        ROW_SUITE,
        run_no=1,
    )
    history.record(contacts(spark, [{}, {}]), ROW_SUITE, run_no=2)
    name_checks_df = (
        history.read()
        .filter("column_name = 'name'")
        .select("dataset_name", "row_count", "status", "run_no")
    )
    assert collect_sorted(name_checks_df) == [
        ("north", 2, "passed", 2),
        ("south", 1, "failed", 1),
    ]


def test_reconciliation_reports_missing_and_duplicate_rows(spark):
    source_df = create_df(
        spark,
        [(1, "lost", "x"), (2, "doubled", " x"), (3, "fine", None)],
        "id int, part string, v string",
    )
    feed_df = create_df(spark, [(2, "x"), (2, "x"), (3, None)], "id int, v string")
    assert collect_sorted(
        reconcile(source_df, feed_df, "id", "part", ["v"]).drop("column_name")
    ) == [
        ("doubled", 1, 2, 0, 1, 0),
        ("fine", 1, 1, 1, 0, 0),
        ("lost", 1, 0, 0, 0, 1),
    ]
