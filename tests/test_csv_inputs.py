"""Tests for reading and validating CSV files."""

import json
from datetime import date

import pytest

from feedgate import (
    ConfigurationError,
    read_csv,
    read_typed_csv,
    validate_columns,
    validate_dataset,
)
from feedgate.landing.rule_entries import read_rule_entries
from tests.support import (
    read_feed_lines,
    collect_sorted,
    read_visible_files,
    write_text,
)

PEOPLE_CSV = (
    'Name,Age,Address\nAnn,007,"1 Elm Road,\nTop floor"\n,abc,x\n"", 7 ,y\n ,,z\n'
)


@pytest.fixture
def rule_file(tmp_path):
    write_text(tmp_path / "people" / "a.csv", PEOPLE_CSV)
    entry = {
        "dataset_name": "people",
        "s3_path": str(tmp_path / "people"),
        "min_rows": 9,
        "mandatory_values": ["Name"],
    }
    entries = [
        {"dataset_name": "People", "s3_path": "elsewhere"},
        entry | {"numeric_values": ["Age"]},
        entry | {"min_rows": 1},
        entry | {"dataset_name": "gated", "expected_columns": ["Zip"]},
        {"dataset_name": "draft", "min_rows": 1},
    ]
    return write_text(tmp_path / "rules.json", json.dumps(entries, indent=2))


def test_uses_first_matching_entry_and_continues_after_failed_check(spark, rule_file):
    results_df = validate_dataset(spark, "people", rule_file).select(
        "dataset", "check_name", "status", "observed"
    )
    assert list(map(tuple, results_df.collect())) == [
        ("people", "min_rows", "failed", 4),
        ("people", "mandatory_values", "failed", 2),
        ("people", "numeric_values", "failed", 2),
    ]


def test_gated_validation_skips_other_checks_on_column_mismatch(spark, rule_file):
    assert [
        row.status
        for row in validate_dataset(spark, "gated", rule_file, gated=True).collect()
    ] == [
        "skipped",
        "skipped",
        "failed",
    ]


@pytest.mark.parametrize(
    ("name", "message"),
    [("nobody", "no entry named 'nobody'"), ("draft", "no s3_path")],
)
def test_missing_or_incomplete_entry_raises_configuration_error(
    spark, rule_file, name, message
):
    with pytest.raises(ConfigurationError, match=message):
        validate_dataset(spark, name, rule_file)


def test_empty_folder_has_no_rows_or_columns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    results_df = validate_columns(
        spark,
        str(tmp_path / "in"),
        {"a": ["not_null", "min_row_count"]},
        str(tmp_path / "out"),
    )
    assert collect_sorted(results_df.select("check_name", "status")) == [
        ("min_row_count", "failed"),
        ("not_null", "error"),
    ]


def test_reads_rule_file_as_dataframe(spark, rule_file):
    entries_df = read_rule_entries(spark, rule_file).select(
        "entry_no", "dataset_name", "min_rows", "numeric_values"
    )
    assert collect_sorted(entries_df)[:3] == [
        (1, "People", None, None),
        (2, "people", 9, ["Age"]),
        (3, "people", 1, None),
    ]


def test_column_rules_write_samples_for_failed_checks_only(spark, tmp_path):
    source = write_text(tmp_path / "in.csv", PEOPLE_CSV)
    output = tmp_path / "out"
    rules = '{"Age": ["is_numeric", "column_count", "min_row_count"], "Address": ["not_null"]}'
    results_df = validate_columns(spark, source, rules, str(output), "4")
    assert sorted(row.message or "" for row in results_df.collect()) == [
        "",
        "Incorrect column count.",
        "Minimum row count (5) not satisfied.",
        "Non-numeric values.",
    ]
    assert {
        folder.name: read_feed_lines(folder)
        for folder in (output / "samples").glob("sample_name=*")
    } == {
        "sample_name=Age_is_numeric": [", 7 ,y", ",abc,x"],
        "sample_name=Age_column_count": ["Expected 4 columns but found 3 columns"],
        "sample_name=Age_min_row_count": [
            "Expected at least 5 rows but found only 4 rows"
        ],
    }


def test_passing_rerun_removes_stale_samples_and_preserves_other_files(spark, tmp_path):
    source = write_text(tmp_path / "in.csv", "a,b\n" + "1,\n" * 12)
    output = tmp_path / "out"
    write_text(output / "notes.txt", "keep")
    assert (
        validate_columns(spark, source, {"b": ["not_null"]}, str(output))
        .first()
        .observed
        == 12
    )
    assert read_feed_lines(output / "samples") == ["1,"] * 10
    validate_columns(spark, source, {"a": ["not_null"]}, str(output))
    assert (
        read_visible_files(output / "samples") == {}
        and (output / "notes.txt").read_text() == "keep"
    )


@pytest.mark.parametrize(("n_violations", "n_files"), [(999, 1), (1000, 1), (1000, 7)])
def test_samples_are_independent_of_violation_count_and_file_count(
    spark, tmp_path, n_violations, n_files
):
    lines = [f"{1000 + i},\n" for i in reversed(range(n_violations))] + ["last,1\n"]
    for i in range(n_files):
        write_text(tmp_path / "in" / f"{i}.csv", "a,b\n" + "".join(lines[i::n_files]))
    validate_columns(
        spark,
        str(tmp_path / "in"),
        {"a": ["is_numeric"], "b": ["not_null"]},
        str(tmp_path / "out"),
    )
    assert read_feed_lines(tmp_path / "out" / "samples") == [
        *(f"{1000 + i}," for i in range(10)),
        "last,1",
    ]


def test_validate_dataset_writes_all_failing_rows(spark, rule_file, tmp_path):
    validate_dataset(spark, "people", rule_file, output_path=str(tmp_path / "out"))
    failing_df = spark.read.parquet(str(tmp_path / "out" / "failing_rows")).select(
        "column_name", "record.Address"
    )
    assert collect_sorted(failing_df) == [
        ("Age", "x"),
        ("Age", "z"),
        ("Name", "x"),
        ("Name", "y"),
    ]


def test_numeric_check_ignores_text_format_when_types_are_inferred(spark, tmp_path):
    source = write_text(tmp_path / "in.csv", "a\n+7\n1e7\nNaN\n")
    output = str(tmp_path / "out")
    for infer_types, expected_violations in ((False, 3), (True, 1)):
        results_df = validate_columns(
            spark, source, {"a": ["is_numeric"]}, output, infer_types=infer_types
        )
        assert results_df.first().observed == expected_violations


@pytest.mark.parametrize(
    ("text", "columns", "row_count"),
    [
        ("", 0, 0),
        ("a,b\n", 2, 0),
        ("a,b,c\n1,2\n1,2,3,4\n", 3, 2),
        ("a,b\r\n1,2\r\n", 2, 1),
    ],
)
def test_column_and_row_counts_for_edge_case_files(
    spark, tmp_path, text, columns, row_count
):
    rules = {"a": ["column_count", "min_row_count"]}
    results_df = validate_columns(
        spark, write_text(tmp_path / "in.csv", text), rules, str(tmp_path / "out"), 3
    )
    assert {row.check_name: row.observed for row in results_df.collect()} == {
        "column_count": columns,
        "min_row_count": row_count,
    }


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "header",
    ["a,b", "Name,Address1,Address2,Age", "c0,c1", "Name,Age,", "Name,Age,Age"],
)
def test_rejects_files_with_mismatched_headers(spark, tmp_path, header, multiline):
    column_names = header.split(",")
    for file_name in ("1.csv", "2.csv"):
        write_text(
            tmp_path / file_name, f"{header}\n{','.join('1' * len(column_names))}\n"
        )
    assert read_csv(spark, str(tmp_path), multiline=multiline).count() == 2
    write_text(
        tmp_path / "3.csv",
        f"{','.join(column_names[::-1])}\n{','.join('2' * len(column_names))}\n",
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), multiline=multiline).collect()


def test_type_inference_is_opt_in(spark, tmp_path):
    source = write_text(
        tmp_path / "in.csv", "code,rate,ok,day\n007,1.5,true,2023-08-31\n"
    )
    assert collect_sorted(read_csv(spark, source)) == [
        ("007", "1.5", "true", "2023-08-31")
    ]
    assert collect_sorted(read_csv(spark, source, infer_types=True)) == [
        (7, 1.5, True, date(2023, 8, 31))
    ]


def test_cast_failure_nulls_only_the_affected_field(spark, tmp_path):
    source = write_text(
        tmp_path / "in.csv", "id,unit.price,day\n007,x,2023-02-30\n4.0, 1e2 ,\n"
    )
    typed_df = read_typed_csv(spark, source, "id int, `unit.price` double, day date")
    assert list(map(tuple, typed_df.collect())) == [
        (7, None, None, "unit.price,day"),
        (None, 100.0, None, "id"),
    ]
    with pytest.raises(ConfigurationError, match="Declare id"):
        read_typed_csv(spark, source, "id array<int>")


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "header",
    ["Name,Age,", "Name,Age,Age", "\ufeffName,Age,Note", '\ufeff"Name","Age","Note"'],
)
def test_reads_headers_with_bom_or_empty_or_duplicate_names(
    spark, tmp_path, header, multiline
):
    df = read_csv(
        spark,
        write_text(tmp_path / "in.csv", f"{header}\nAnn,1,x\n"),
        multiline=multiline,
    )
    assert df.columns[0] == "Name" and collect_sorted(df) == [("Ann", "1", "x")]


def test_missing_files_raise_configuration_error(spark, tmp_path):
    with pytest.raises(ConfigurationError, match="does not exist"):
        validate_dataset(spark, "people", str(tmp_path / "rules.json"))
    with pytest.raises(ConfigurationError, match="does not exist"):
        validate_columns(spark, str(tmp_path / "in.csv"), {}, str(tmp_path / "out"))
