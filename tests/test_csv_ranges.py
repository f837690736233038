"""Tests that reading a CSV file in byte ranges matches Spark's reader. All files are synthetic and many are malformed."""

import gzip
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate import ConfigurationError, read_csv, read_numbered_csv, read_typed_csv
from feedgate.sources.csv_ranges import CsvFiles
from feedgate.tasks import csv_records
from feedgate.workspace import session_settings
from tests.support import get_physical_plan, collect_sorted, write_text

TINY_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "2000"}


def written(value):
    return (
        '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
        if set(value) & set(',"\r\n')
        else value
    )


def read_records_by_range(path, split_offsets, block_bytes):
    """Return (first line number, text) for every record, reading each range with only the scan state of earlier ranges."""
    uri = f"file:{path}"
    layout = csv_records.CsvLayout()
    records = []
    is_quoted = False
    n_lines = 0
    for start, end in pairwise(split_offsets):
        for texts, line_offsets in csv_records.read_records(
            uri, start, end, layout, is_quoted, block_bytes
        ):
            records += zip((line_offsets + n_lines + 1).tolist(), texts.to_pylist())
        scan = csv_records.scan_range(uri, start, end, layout)
        is_quoted = scan.ends_quoted[is_quoted]
        n_lines = n_lines + scan.n_lines
    return records


def split_offsets_strategy(size):
    return st.sets(st.integers(0, size)).map(
        lambda offsets: sorted(offsets | {0, size})
    )


@example_settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\\\né ', max_size=6), min_size=1, max_size=3), max_size=8
    ),
    st.data(),
)
def test_no_record_is_lost_duplicated_or_truncated(tmp_path_factory, rows, data):
    text, expected = "", []
    for row in rows:
        record = ",".join(map(written, row)) + "\n"
        expected += [(text.count("\n") + 1, record.encode())] if record != "\n" else []
        text += record
    path = write_text(tmp_path_factory.getbasetemp() / "sound.csv", text)
    assert (
        read_records_by_range(
            path,
            data.draw(split_offsets_strategy(len(text.encode()))),
            data.draw(st.integers(1, 40)),
        )
        == expected
    )


@example_settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.text('a,""\\\n\r\ufeff', max_size=40), st.data())
def test_records_of_arbitrary_input_are_independent_of_split_offsets(
    tmp_path_factory, text, data
):
    path = write_text(tmp_path_factory.getbasetemp() / "damaged.csv", text)
    size = len(text.encode())
    split_records = read_records_by_range(
        path, data.draw(split_offsets_strategy(size)), data.draw(st.integers(1, 20))
    )
    assert split_records == read_records_by_range(path, [0, size], 1000)


def test_scan_range_reads_back_only_as_far_as_needed(tmp_path, monkeypatch):
    block_sizes = []
    original_quoting = csv_records._Quoting
    monkeypatch.setattr(
        csv_records,
        "_Quoting",
        lambda block, mark: block_sizes.append(len(block))
        or original_quoting(block, mark),
    )
    for line, ends_quoted, expect_full_scan in (
        ('1,"a,b"\n', (False, False), False),
        ("1,a b c\n", (True, False), True),
    ):
        block_sizes.clear()
        path = write_text(tmp_path / "in.csv", '0,"open\n' + line * 200_000)
        scan = csv_records.scan_range(
            f"file:{path}", 0, 1_500_000, csv_records.CsvLayout(), count_lines=False
        )
        assert (
            scan.ends_quoted == ends_quoted
            and (sum(block_sizes) > 100_000) == expect_full_scan
        )


def test_finds_header_after_ranges_of_empty_lines(spark, tmp_path):
    path = write_text(tmp_path / "in.csv", "\n" * 1000 + "a,b\n" + "1,2\n" * 500)
    assert collect_sorted(read_csv(spark, path, range_bytes=300)) == [("1", "2")] * 500


def test_matches_spark_reader_on_malformed_files(spark, tmp_path):
    rng = random.Random(1)
    for i, line_end in enumerate(["\n", "\n", "\r\n", "\r"]):
        tokens = [
            *'ab,,,"""\\ #é\x00\ufeff\uffff',
            line_end,
            line_end,
            *(["\r"] if i == 0 else []),
        ]
        text = re.sub(
            rf'("\\[^,{line_end}]*?")(?=\\)',
            r"\1,",
            "".join(rng.choices(tokens, k=60_000)),
        )
        write_text(tmp_path / f"{i}.csv", f"\ufeffhead{line_end}{text}")
    schema = StructType.fromDDL(", ".join(f"c{index} string" for index in range(8)))
    expected = (
        spark.read.schema(schema)
        .csv(str(tmp_path), multiLine=True)
        .select("*", "_metadata.file_path")
    )
    files = CsvFiles(spark, [str(tmp_path)], {"multiLine": True}, range_bytes=20_000)
    assert files.are_cut
    actual, expected = (
        Counter(map(tuple, df.collect()))
        for df in (files.read(schema, with_file=True), expected)
    )
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def test_single_file_is_read_in_parallel_without_shuffle(spark, tmp_path):
    notes = [
        "plain",
        'Id,Note\n7,"looks like a record"\n',
        " 007 ",
        "back\\slash\\\n",
        "\n" * 30_000,
        "é\r\n\r",
    ]
    text, expected = "\nId,Note\n", []
    for i in range(3000):
        note = notes[i % len(notes)][: 30_000 if i == 1000 else 99]
        expected.append((str(i), note, text.count("\n") + 1))
        text += f"{i},{written(note)}\n" + "\n" * (i % 100 == 0)
    path = write_text(tmp_path / "é [1].csv", text)
    numbered_df = read_numbered_csv(spark, path)
    assert list(map(tuple, numbered_df.collect())) == expected
    assert numbered_df.select(
        F.spark_partition_id()
    ).distinct().count() > 1 and "Exchange" not in get_physical_plan(numbered_df)


def test_large_file_is_split_by_default_and_never_broadcast(spark, tmp_path):
    df = read_csv(
        spark,
        write_text(tmp_path / "large.csv", "a,b\n" + f'1,"{"x" * 90}\n"\n' * 100_000),
    )
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 1 and sum(partition_sizes) == 100_000
    assert "Broadcast" not in get_physical_plan(
        df.join(spark.range(10**9).selectExpr("string(id) AS a"), "a")
    )


def test_reads_large_small_and_compressed_files_in_one_folder(spark, tmp_path):
    text = "code,rate,day,note\n" + "".join(
        f'{i:05},1.5,2023-08-31,"a\n b "\n' for i in range(300)
    )
    write_text(tmp_path / "branch=007" / "large.csv", text)
    write_text(
        tmp_path / "branch=a%2Fb+c" / "small.csv",
        "CODE,rate,day,note\n9999999999,2,,\n",
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(text.encode(), compresslevel=0)
    )
    for infer_types in (False, True):
        split_df = read_csv(
            spark,
            str(tmp_path),
            infer_types,
            folder_columns=["branch"],
            range_bytes=3000,
        )
        unsplit_df = read_csv(
            spark, str(tmp_path), infer_types, folder_columns=["branch"]
        )
        assert "MapInArrow" in get_physical_plan(
            split_df
        ) and "MapInArrow" not in get_physical_plan(unsplit_df)
        assert split_df.dtypes == unsplit_df.dtypes and collect_sorted(
            split_df
        ) == collect_sorted(unsplit_df)
    assert [dtype for _, dtype in split_df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
    assert collect_sorted(split_df.groupBy("branch").count()) == [
        ("007", 300),
        ("a/b+c", 1),
        (None, 300),
    ]


@pytest.mark.parametrize("header", ["a,b", "a,", "a,a"])
def test_rejects_large_file_with_mismatched_header(spark, tmp_path, header):
    write_text(tmp_path / "1.csv", f"{header}\n" + "1,2\n" * 100)
    write_text(tmp_path / "2.csv", f"{header}\n3,4\n")
    assert read_csv(spark, str(tmp_path), range_bytes=200).count() == 101
    write_text(tmp_path / "3.csv", "b,a\n" + "1,2\n" * 100)
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), range_bytes=200).collect()


def test_detects_extra_values_and_cast_failures_in_split_file(spark, tmp_path):
    path = write_text(tmp_path / "in.csv", "a,b\n" + "1,2,\nshort\n" * 500)
    with session_settings(spark, TINY_SPLIT_SETTINGS):
        assert len(read_csv(spark, path, reject_surplus=True).collect()) == 1000
        assert collect_sorted(
            read_typed_csv(spark, path, "a int, b int").distinct()
        ) == [(1, 2, None), (None, None, "a")]
        write_text(tmp_path / "in.csv", "a,b\n" + "1,2\n" * 1500 + "1,,LOST\n")
        with pytest.raises(Exception, match="more values than its header: 1,,LOST"):
            read_csv(spark, path, reject_surplus=True).collect()


def test_executors_read_ranges_without_package_installed(spark, tmp_path, monkeypatch):
    # Changing the environment makes Spark start new Python workers, in which the package cannot be imported.
    write_text(
        tmp_path / "modules" / "feedgate.py",
        "raise ImportError('feedgate is not installed')\n",
    )
    monkeypatch.setitem(
        spark.sparkContext.environment, "PYTHONPATH", str(tmp_path / "modules")
    )
    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONSAFEPATH", "1")
    df = read_csv(
        spark,
        write_text(tmp_path / "in.csv", "a,b\n" + '1,"2\n\uffff"\n' * 100),
        range_bytes=300,
    )
    assert (
        "MapInArrow" in get_physical_plan(df)
        and collect_sorted(df) == [("1", "2\n\uffff")] * 100
    )


def test_falls_back_to_unsplit_read_on_spark_only_filesystem(spark, tmp_path):
    write_text(tmp_path / "in.csv", "a,b\n" + '1,"2\n"\n' * 100)
    with session_settings(
        spark, {"fs.viewfs.mounttable.inputs.link./data": f"file://{tmp_path}"}
    ):
        assert (
            read_csv(spark, "viewfs://inputs/data/in.csv", range_bytes=100).count()
            == 100
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("", []),
        ("a,b\n", []),
        ("a,b\n,\n1", [(None, None, 2), ("1", None, 3)]),
        ('a\n"open\n', [("open\n", 2)]),
    ],
)
def test_read_numbered_csv_handles_edge_case_files(spark, tmp_path, text, expected):
    assert (
        list(
            map(
                tuple,
                read_numbered_csv(
                    spark, write_text(tmp_path / "in.csv", text)
                ).collect(),
            )
        )
        == expected
    )


def test_read_numbered_csv_rejects_unsupported_inputs(spark, tmp_path):
    for path in (
        str(tmp_path),
        write_text(tmp_path / "in.gz", ""),
        write_text(tmp_path / "in.csv", "first_line\n"),
    ):
        with pytest.raises(ConfigurationError):
            read_numbered_csv(spark, path)
