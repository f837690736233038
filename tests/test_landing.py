"""Tests for landing-area behaviour that the SQL definitions do not cover."""

from datetime import datetime
from feedgate.landing.dataset_suites import validate_datasets
from feedgate.landing.file_checks import file_row_count_checks
from feedgate.landing.requests import parse_requests, run_requests
from feedgate.landing.resends import find_duplicate_files
from feedgate.landing.rule_entries import datasets
from feedgate.sources.landing import LandingArea
from feedgate.sources.tables import SCHEMAS
from tests.support import (
    create_df,
    create_landing_area,
    get_physical_plan,
    collect_sorted,
    settings,
)


def test_requests_write_up_to_ten_samples_per_failed_check(spark, tmp_path):
    area = create_landing_area(
        spark,
        {"in/a.csv": ["", "Name,Age", *[f",{age}" for age in range(12)], "Ann,x"]},
    )
    request_rules = [
        (1, '{"Name": ["not_null"], "Age": ["not_null"]}'),
        (2, '{"Age": ["is_numeric"]}'),
        (3, "{"),
    ]
    requests = [
        (request_id, datetime(2023, 8, 31), "in/a.csv", rules, f"out/{request_id}", "2")
        for request_id, rules in request_rules
    ]
    results_df = run_requests(
        area, create_df(spark, requests, SCHEMAS["validation_requests"]), str(tmp_path)
    )
    assert collect_sorted(results_df) == [
        (1, "Age", "not_null", "passed", 0),
        (1, "Name", "not_null", "failed", 12),
        (2, "Age", "is_numeric", "failed", 1),
        (3, None, None, "error", None),
    ]
    samples_df = spark.read.parquet(str(tmp_path / "samples")).select(
        "request_id", "output_path", "line_text"
    )
    assert collect_sorted(samples_df) == [
        *[(1, "out/1", f",{age}") for age in range(10)],
        (2, "out/2", "Ann,x"),
    ]


def test_duplicate_detection_respects_line_order_and_ignores_blank_lines(spark):
    lines = ["h", *map(str, range(60_000))]
    area = create_landing_area(
        spark,
        {
            "in/original": lines,
            "in/spaced": ["", *lines[:9], "  ", *lines[9:]],
            "in/swapped": [*lines[:-2], lines[-1], lines[-2]],
            "in/twins": ["h", "a", "a"],
            "in/other twins": ["h", "b", "b"],
            "elsewhere/same": lines,
        },
    )
    assert collect_sorted(find_duplicate_files(area)) == [(2, 1, 60_000, 0)]


def test_dataset_columns_are_resolved_by_position_from_first_header(spark):
    area = create_landing_area(
        spark,
        {"in/0": [" "], "in/1": ["Name,Age", "Ann,1"], "in/2": ["Age,Name", "2,Bo"]},
    )
    entries_df = create_df(
        spark,
        [(1, "people", "in/", 2, None, None, ["Age"])],
        SCHEMAS["dataset_configs"],
    )
    results_df = validate_datasets(area, datasets(entries_df)).select(
        "check_name", "status", "observed"
    )
    assert collect_sorted(results_df) == [
        ("min_rows", "passed", 2),
        ("numeric_values", "failed", 1),
    ]


def test_time_between_duplicates_ignores_session_daylight_saving(spark):
    area = create_landing_area(spark, {"in/a": ["h", "1"], "in/b": ["h", "1"]})
    landed_at_expr = "if(file_id = 1, TIMESTAMP_NTZ '2023-03-12 02:30:00', TIMESTAMP_NTZ '2023-03-12 03:10:00.9') AS landed_at"
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            find_duplicate_files(
                LandingArea(
                    area.files.selectExpr("file_id", "path", landed_at_expr), area.lines
                )
            ).first()[3]
            == 2400
        )


def test_only_last_value_of_duplicate_json_key_must_be_a_list(spark):
    valid_rules = [
        '{"Age": 5, "Age": ["not_null"]}',
        ' {"Age": {"x": [1]}, "Age": [], "Age": ["not_null"]}\n',
    ]
    invalid_rules = [
        '{"Age": ["not_null"], "Age": 5}',
        '{"Age": [1]}',
        '{"Age": ["a", null]}',
        '{"Age": null}',
    ]
    invalid_rules += [
        '{"Age": "[\\"not_null\\"]"}',
        "{'Age': []}",
        '{"Age": []} {}',
        '{"Age": []}, {}',
    ]
    invalid_rules += ['{"Age": [],}', "[]"]
    rows = [
        (request_id, None, "in.csv", rules, "out", "1")
        for request_id, rules in enumerate(valid_rules + invalid_rules)
    ]
    parsed_rows = (
        parse_requests(create_df(spark, rows, SCHEMAS["validation_requests"]))
        .orderBy("request_id")
        .collect()
    )
    assert [row.checks for row in parsed_rows] == [[("Age", "not_null")]] * len(
        valid_rules
    ) + [None] * len(invalid_rules)


def test_catalog_rescans_only_for_late_headers_and_never_sorts_lines(
    spark, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        "feedgate.sources.landing.materialize",
        lambda df: plans.append(get_physical_plan(df)) or df,
    )
    files = {"a.csv": ["", " ", "h,i", "1,2"], "b.csv": ["j"], "c.csv": [""]}
    expected = [(None, 0), (["h", "i"], 1), (["j"], 0)]
    assert (
        collect_sorted(
            create_landing_area(spark, files).catalog.select("header", "record_count")
        )
        == expected
    )
    assert len(plans) == 1 and plans[0].rindex("HashAggregate") > plans[0].rindex(
        "Sort"
    )
    late_header_area = create_landing_area(
        spark, files | {"d.csv": [*[""] * 50, "\ufeffk", "1"]}
    )
    assert collect_sorted(
        late_header_area.catalog.select("header", "record_count")
    ) == [*expected, (["k"], 1)]


def test_row_count_checks_scan_lines_once(spark, odd_folder):
    assert (
        get_physical_plan(file_row_count_checks(spark, odd_folder)).count(
            "line_text:string"
        )
        == 1
    )
