"""Tests on small inputs with hand-computed results, covering both sides of each boundary condition."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.types import StructType

from feedgate.delivery.current_records import snapshot_delta_feed
from feedgate.delivery.table_feeds import month_end_feed
from feedgate.landing import (
    dataset_suites,
    drift,
    file_checks,
    inferred_checks,
    records,
    rule_entries,
)
from feedgate.monitoring import batches, daily, month_end
from feedgate.profiling import exact, suggestions
from feedgate.sources.tables import SCHEMAS
from feedgate.store import objects
from feedgate.validation import keys
from tests import odd_tables
from tests.support import assert_same_rows

FEEDS_ROOT = "s3://outbound.invalid/feeds/"


def day(day_of_month, month=8):
    return datetime(2023, month, day_of_month)


def build_rows_with_defaults(table, defaults, rows):
    columns = StructType.fromDDL(SCHEMAS[table]).names
    full_rows = (
        dict.fromkeys(columns) | {columns[0]: index} | defaults | row
        for index, row in enumerate(rows)
    )
    return [tuple(row.values()) for row in full_rows]


def contacts(*rows):
    defaults = {
        "dataset_name": "n",
        "batch_id": 1,
        "landed_at": day(1),
        "name": "Ann",
        "age": "30",
    }
    return {"contacts": build_rows_with_defaults("contacts", defaults, rows)}


def build_batch_rows(batch_id, n_rows, n_invalid=0):
    rows = [{"name": None}] * n_invalid + [{}] * (n_rows - n_invalid)
    return [row | {"batch_id": batch_id, "landed_at": day(batch_id)} for row in rows]


def build_landing_tables(files, *entries):
    return {
        "csv_files": [(file_id, path, day(1)) for file_id, path in enumerate(files, 1)],
        "csv_lines": [
            (file_id, *line)
            for file_id, lines in enumerate(files.values(), 1)
            for line in enumerate(lines)
        ],
        "dataset_configs": build_rows_with_defaults(
            "dataset_configs", {"s3_path": "a/"}, entries
        ),
    }


def make_events(*rows):
    """Build object events one day apart from (operation, path, source_path, size_bytes) tuples."""
    return {
        "object_events": [
            (event_id, day(event_id), day(1), *row)
            for event_id, row in enumerate(rows, 1)
        ]
    }


@pytest.fixture
def expect(spark, tmp_path):
    def assert_job_output(job, tables, columns, *expected):
        result_df = job(spark, odd_tables.write(tmp_path, tables)).select(
            *columns.split()
        )
        assert_same_rows(map(tuple, result_df.collect()), expected)

    return assert_job_output


def test_header_drift(expect):
    headers = ["a,b", "b,a", "A, b", "a,b,", "a", "a,c", "a,b", "b,a", ""]
    expect(
        drift.header_drift,
        build_landing_tables(
            {f"a/{index}": [header] for index, header in enumerate(headers)}
        ),
        "file_id drift added removed",
        (2, "reordered", [], []),
        (8, "reordered", [], []),
        (3, "respelled", ["A", " b"], ["a", "b"]),
        (4, "extended", [""], []),
        (5, "reduced", [], ["b"]),
        (6, "different", ["c"], ["b"]),
    )


def test_malformed_lines(expect):
    expect(
        records.malformed_csv_lines,
        build_landing_tables(
            {"a/1": ["\ufeffa,b", '"1,1",2', "a,b", '"open,2', " ", "1", "1,2,"]}
        ),
        "line_no problem field_count",
        (2, "repeated_header", 2),
        (3, "unclosed_quote", 1),
        (5, "too_few_fields", 1),
        (6, "too_many_fields", 3),
    )


def test_csv_scan_resolves_columns_by_header(expect):
    files = {
        "a/1": ["Age,Name,Name", ' 7,"",x', "8"],
        "a/2": ["name, Age", "no,no"],
        "a/3": ["Address", '"a,b"'],
    }
    expected = (1, None, " 7", None), (1, None, "8", None), (3, None, None, "a,b")
    expect(
        records.csv_scan_by_header,
        build_landing_tables(files),
        "file_id name age address",
        *expected,
    )


def test_file_verdicts(expect):
    files = [
        [],
        ["name,Age", "x,1"],
        ["Name,Age", ",x"],
        ["Age,Name", "x,", "1, "],
        ["Name,Age", " ,1e3", "x,NaN"],
    ]
    entry = {
        "dataset_name": "d",
        "min_rows": 2,
        "mandatory_values": ["Name"],
        "numeric_values": ["Age"],
    }
    expect(
        file_checks.gated_file_verdicts,
        build_landing_tables(
            {f"a/{index}": lines for index, lines in enumerate(files)}, entry
        ),
        "file_id bad_records verdict",
        (1, None, "no_header"),
        (2, None, "missing_columns"),
        (3, 1, "too_few_rows"),
        (4, 1, "bad_values"),
        (5, 0, "passed"),
    )


def test_header_checks(expect):
    expect(
        file_checks.file_header_checks,
        build_landing_tables(
            {"a/1": ["a,b"], "a/2": ["A,,b"], "a/3": []},
            {"dataset_name": "d", "expected_columns": [*"bab", None]},
        ),
        "file_id missing_columns count_message",
        (1, [], None),
        (2, ["a"], "Expected 2 columns but found 3 columns"),
        (3, ["b", "a"], "Expected 2 columns but found 0 columns"),
    )


def test_row_count_checks(expect):
    expect(
        file_checks.file_row_count_checks,
        build_landing_tables(
            {f"a/{count}": ["h", " ", *"x" * count] for count in (1, 2, 5, 6)}
        ),
        "record_count min_rows_message min_row_count_passed",
        (1, "Expected at least 2, but got 1 rows.", False),
        (2, None, False),
        (5, None, False),
        (6, None, True),
    )


def test_schema_gate_skips_checks_when_expected_columns_are_missing(expect):
    rules = {"min_rows": 1, "mandatory_values": ["a", "z"]}
    gated_entry = rules | {
        "dataset_name": "stopped",
        "expected_columns": ["y", "a", "A"],
    }
    expect(
        dataset_suites.schema_gated_suites,
        build_landing_tables(
            {"a/1": ["a,b", ",1"]}, rules | {"dataset_name": "open"}, gated_entry
        ),
        "dataset column_name status observed message",
        ("open", None, "passed", 1, None),
        ("open", "a", "failed", 1, None),
        ("open", "z", "error", None, None),
        ("stopped", None, "failed", 2, "Missing columns: y, A"),
        *(("stopped", name, "skipped", None, None) for name in (None, "a", "z")),
    )


def test_inferred_types(expect):
    values = [["+7", "007", '""'], ["1e7", "NaN", "1"], ["+7", "true"], []]
    files = {f"a/{index}": ["n", *lines] for index, lines in enumerate(values)} | {
        "a/9": ["m"]
    }
    expected_by_file = [
        ("integer", 1, 0),
        ("double", 0, 1),
        ("other", 1, 2),
        ("other", 0, 0),
        (None, None, None),
    ]
    expect(
        inferred_checks.inferred_type_suite,
        build_landing_tables(files, {"dataset_name": "d", "numeric_values": ["n"]}),
        "file_id check_name inferred_type observed",
        *(
            (file_id, "numeric_values", dtype, count)
            for file_id, (dtype, count, _) in enumerate(expected_by_file, 1)
        ),
        *(
            (file_id, "is_numeric", dtype, count)
            for file_id, (dtype, _, count) in enumerate(expected_by_file, 1)
        ),
    )


def test_rule_file_audit(expect):
    entries = [
        {},
        {"dataset_name": "d", "expected_columns": ["a"], "numeric_values": ["a", "z"]},
        {"dataset_name": "d"},
        {"dataset_name": "D", "s3_path": ""},
        {"dataset_name": "e", "s3_path": "b/"},
        {"dataset_name": "f", "mandatory_values": [None]},
    ]
    expect(
        rule_entries.rule_file_audit,
        build_landing_tables({"a/1": ["a"]}, *entries),
        "entry_no finding column_name",
        (0, "no_name", None),
        (1, "never_delivered", "z"),
        (1, "ungated", "z"),
        (2, "shadowed", None),
        (3, "no_path", None),
        (4, "no_files", None),
        (5, "no_rules", None),
    )


def test_rule_coverage(expect):
    entries = {"dataset_name": "d", "expected_columns": ["a", "b"]}, {
        "dataset_name": "e",
        "numeric_values": ["a"],
    }
    files = {"a/1": ["a,b,c,a", "1", "1"], "a/2": ["a", "1"], "loose": ["a"]}
    expect(
        rule_entries.rule_coverage,
        build_landing_tables(
            files,
            *entries,
            {"dataset_name": "f", "s3_path": "", "numeric_values": ["a"]},
        ),
        "folder column_name file_count record_count coverage",
        ("a/", "a", 2, 3, "values"),
        ("a/", "b", 1, 2, "presence"),
        ("a/", "c", 1, 2, "none"),
        ("", "a", 1, 0, "no_dataset"),
    )


def test_feed_folder_audit(expect):
    events = make_events(
        ("put", f"{FEEDS_ROOT}gone/feed.csv", None, 1),
        ("delete", f"{FEEDS_ROOT}gone/feed.csv", None, None),
        ("copy", f"{FEEDS_ROOT}marker/feed.csv", f"{FEEDS_ROOT}marker/_SUCCESS", 0),
        ("put", f"{FEEDS_ROOT}left/feed.csv", None, 1),
        ("put", f"{FEEDS_ROOT}left/part-0", None, None),
        ("put", f"{FEEDS_ROOT}ok/feed.csv", None, 1),
        ("put", f"{FEEDS_ROOT}ok/_SUCCESS", None, 0),
    )
    expect(
        objects.feed_folder_audit,
        events,
        "status delivered_at leftover_count leftover_bytes",
        ("missing", None, 0, 0),
        ("marker_copied", day(3), 0, 0),
        ("leftovers", day(4), 1, 0),
        ("ok", day(6), 0, 0),
    )


def test_dated_copies_expire_after_exactly_30_days(expect):
    file_names = [
        "a_20230830.csv",
        "a_20230801.csv",
        "a_20230731.csv",
        "a_20230230.csv",
        "a_19990101",
    ]
    expect(
        objects.dated_copy_retention,
        make_events(*(("put", f"x/{name}", None, 1) for name in file_names)),
        "series stamp_date disposition",
        ("x/a.csv", date(2023, 8, 30), "latest"),
        ("x/a.csv", date(2023, 8, 1), "kept"),
        ("x/a.csv", date(2023, 7, 31), "expired"),
        ("x/a", date(1999, 1, 1), "latest"),
    )


def test_failure_streaks(expect):
    batch_counts = [(1, 0), (3, 2), (2, 0), (2, 1), (2, 0), (2, 1), (1, 1)]
    expect(
        batches.failure_streaks,
        contacts(
            *(
                row
                for batch_id, counts in enumerate(batch_counts, 1)
                for row in build_batch_rows(batch_id, *counts)
            )
        ),
        "first_batch_id last_batch_id invalid_rows recovered_at",
        (1, 2, 2, day(3)),
        (6, 7, 2, None),
    )


def test_rate_jump_and_size_drop_thresholds_are_exclusive(expect):
    expect(
        batches.batch_quality_regressions,
        contacts(
            *build_batch_rows(1, 40, 28),
            *build_batch_rows(2, 10, 8),
            *build_batch_rows(3, 6, 5),
        ),
        "batch_id usual_rate usual_rows rate_jump size_drop",
        (1, None, None, False, False),
        (2, 0.7, 40.0, False, False),
        (3, 0.72, 25.0, True, True),
    )


def test_resent_batch_requires_same_multiset_of_records(expect):
    names_by_batch = {
        1: ["a", "a", None],
        2: [None, "a", "a"],
        3: ["a", None, None],
        4: ["a", "a", ""],
    }
    rows = (
        {"batch_id": batch_id, "name": name}
        for batch_id, names in names_by_batch.items()
        for name in names
    )
    expect(
        batches.resent_batches,
        contacts(*rows),
        "batch_id original_batch_id row_count",
        (2, 1, 3),
    )


def test_weekly_rate_uses_rolling_window_of_seven_calendar_days(expect):
    expect(
        daily.daily_violation_rates,
        contacts(
            {"name": "", "age": None},
            {"name": " "},
            *build_batch_rows(7, 2),
            *build_batch_rows(8, 2, 1),
        ),
        "landed_on bad_ages invalid_rows week_rate",
        (date(2023, 8, 1), 1, 1, 0.5),
        (date(2023, 8, 7), 0, 0, 0.25),
        (date(2023, 8, 8), 0, 1, 0.25),
    )


def test_month_end_window_boundaries(expect):
    tables = contacts(
        *(
            {"landed_at": ts}
            for ts in (day(23), day(24), day(2, 9), day(4, 9), day(5, 9))
        )
    )
    missing_days = [
        date(2023, 8, 25),
        *(date(2023, 8, 28) + timedelta(days) for days in range(5)),
    ]
    expect(
        month_end.month_end_completeness,
        tables,
        "closing_day missing_days",
        (date(2023, 8, 31), missing_days),
    )
    expected_feed = "closing_20230831.csv", 2, date(2023, 8, 24), date(2023, 9, 4)
    expect(
        month_end_feed, tables, "feed_name row_count first_day last_day", expected_feed
    )


def test_snapshot_delta_distinguishes_null_from_empty_string(expect):
    july = {"landed_at": datetime(2023, 7, 31, 23, 59)}
    rows = [
        july | {"account_no": "a"},
        {"account_no": "a", "address": ""},
        {"account_no": "new"},
    ]
    rows += [
        july | {"account_no": "b", "updated_at": day(1, 7)},
        {"account_no": "b", "name": "undated, so older"},
    ]
    expected = ("a", "changed", "address", 0, 1), ("new", "added", None, None, 2)
    columns = "account_no change_type changed_columns old_row_id new_row_id"
    expect(snapshot_delta_feed, contacts(*rows), columns, *expected)


def test_duplicate_keys(expect):
    rows = [{"account_no": key} for key in ("a", "a", "b", "", "", "c", "c ")]
    rows += [{"account_no": "b", "address": ""}, {"account_no": "c", "batch_id": 2}]
    expected = ("a", 0, 1, "repeat"), ("b", 2, 2, "conflict")
    expect(
        keys.duplicate_key_check,
        contacts(*rows),
        "account_no first_row_id variants kind",
        *expected,
    )


def test_account_referential_integrity(expect):
    key_name_pairs = [
        ("", "x"),
        ("1", "x"),
        ("01", " "),
        ("01", "ÉVA"),
        ("01", " éVA "),
    ]
    tables = contacts(
        *({"account_no": key, "name": name} for key, name in key_name_pairs)
    )
    tables["accounts"] = build_rows_with_defaults(
        "accounts", {}, [{"account_no": "01", "name": "éva"}]
    )
    outcomes = "missing_key", "unknown_key", "name_unchecked", "name_differs", "matched"
    expect(
        keys.database_reference_check,
        tables,
        "first_row_id outcome",
        *enumerate(outcomes),
    )


def test_value_profiling(expect):
    def get_age_profile(spark, data_dir):
        return exact.column_profile(spark, data_dir).filter("column_name = 'age'")

    ages = None, "", " ", "x", "x", "b", "B", "🙂" * 4, "+7", "NaN"
    tables = contacts(*({"age": age, "balance": "1"} for age in ages))
    columns = "null_count empty_count blank_count distinct_count max_length max_number"
    expect(get_age_profile, tables, columns, (1, 1, 1, 8, 4, 7.0))
    expect(
        exact.top_offending_values,
        tables,
        "place bad_value",
        *enumerate(["x", None, "", " ", "B"], 1),
    )
    rule_mismatches = (
        (None, "numeric_values"),
        ("+7", "is_numeric"),
        ("NaN", "is_numeric"),
    )
    expect(
        exact.numeric_rule_comparison,
        tables,
        "raw_value failing_rule",
        *rule_mismatches,
    )


def test_suggests_rules_with_violation_rate_at_most_5_percent(expect):
    history = [{"age": "x"}, {"name": ""}, {"name": None}, *[{}] * 17]
    expect(
        suggestions.suggested_rules,
        contacts(*(row | {"landed_at": day(30, 6)} for row in history), {"age": "+7"}),
        "column_name check_name history_rate holds",
        ("age", "not_null", 0.0, True),
        ("age", "mandatory_values", 0.0, True),
        ("age", "numeric_values", 0.05, True),
        ("age", "is_numeric", 0.05, False),
    )
