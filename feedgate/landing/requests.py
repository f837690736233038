"""Run a queue of per-column validation requests as a single job.

Each request specifies a file and its own rules as JSON text. Requests are processed as data: an invalid
request produces an error row, and a file referenced by many requests is read only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.csv_fields import find_column_position
from feedgate.landing.record_checks import find_violating_records
from feedgate.operators.evaluate import SAMPLE_SIZE
from feedgate.operators.ranking import get_top_n_rows
from feedgate.operators.skew import salted_join
from feedgate.plans.checks import DEFAULT_MIN_ROW_COUNT, ERROR, FAILED, PASSED
from feedgate.plans.rules import IS_NUMERIC, NOT_NULL, RuleBook
from feedgate.sources.landing import LandingArea
from feedgate.sources.tables import read_table
from feedgate.storage import join_path
from feedgate.workspace import materialize, new_folder_path, save_table

REQUEST_RULES = (NOT_NULL, IS_NUMERIC)

# Allow only standard JSON tokens in the object. from_json validates the grammar but also accepts single quotes.
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_TOKENS_PATTERN = rf"\A[ \t\n\r]*+\{{(?:{_JSON_STRING_PATTERN}|true|false|null|[-+.0-9eE\[\]{{}}:, \t\n\r])*+\z"
_STRING_LIST_PATTERN = (
    rf"\A\[(?:{_JSON_STRING_PATTERN}(?:,{_JSON_STRING_PATTERN})*+)?\]\z"
)

# Wrap the object in an array so that trailing content becomes a second element or a parse error.
_MEMBERS_EXPR = """transform(
    from_json('[' || validations || ']', 'array<map<string, variant>>'),
    object -> transform(map_entries(object), member -> struct(member.key AS key, to_json(member.value) AS json)))"""
# The parsed map retains duplicate keys, so keep only the last occurrence of each.
_DEDUPLICATED_MEMBERS_EXPR = """filter(
    members, (member, index) -> NOT array_contains(slice(members.key, index + 2, size(members)), member.key))"""
_REQUESTED_CHECKS_EXPR = """flatten(transform(members, member -> transform(
    array_distinct(from_json(member.json, 'array<string>')),
    rule -> struct(member.key AS column_name, rule AS check_name))))"""
_OBSERVED_EXPR = f"""CASE
    WHEN check_name = 'column_count' THEN column_count
    WHEN check_name = 'min_row_count' THEN least(record_count, {DEFAULT_MIN_ROW_COUNT + 1})
    WHEN field_no IS NOT NULL THEN coalesce(violations, 0) END AS observed"""
_STATUS_EXPR = f"""CASE
    WHEN observed IS NULL THEN '{ERROR}'
    WHEN CASE check_name
        WHEN 'column_count' THEN observed = expected_count
        WHEN 'min_row_count' THEN observed > {DEFAULT_MIN_ROW_COUNT}
        ELSE observed = 0 END THEN '{PASSED}'
    ELSE '{FAILED}' END AS status"""

_CHECK_KEYS = ["file_id", "check_name", "column_name"]


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and parse their ``checks`` array, which is null if any argument is invalid."""
    has_valid_args = (
        F.expr("output_path != ''")
        & F.col("expected_count").rlike(r"\A *[+-]?[0-9]+ *\z")
        & F.col("validations").rlike(_JSON_TOKENS_PATTERN)
        & F.col("validations").rlike(r"\}[ \t\n\r]*+\z")
    )
    all_string_lists = F.forall(
        "members", lambda member: member.json.rlike(_STRING_LIST_PATTERN)
    )
    return (
        requests.drop("requested_at")
        .distinct()
        .withColumn("objects", F.when(has_valid_args, F.expr(_MEMBERS_EXPR)))
        .withColumn("members", F.expr("if(size(objects) = 1, objects[0], NULL)"))
        .withColumn("members", F.expr(_DEDUPLICATED_MEMBERS_EXPR))
        .withColumn("members", F.when(all_string_lists, F.col("members")))
        .selectExpr(
            "request_id",
            "s3_path AS path",
            "output_path",
            "try_cast(expected_count AS bigint) AS expected_count",
            f"{_REQUESTED_CHECKS_EXPR} AS checks",
        )
    )


def run_requests(
    area: LandingArea,
    requests: DataFrame,
    output_path: str,
    rules: RuleBook | None = None,
) -> DataFrame:
    """Return the check results for each request and save up to ten violating records per failed check.

    Samples are written to a single table, ``output_path/samples``, keyed by request, column and rule, with
    the request's own output path as a column. One folder per request would create millions of small files.
    """
    rules = rules or RuleBook(REQUEST_RULES)
    checks = materialize(_explode_request_checks(area, requests, rules))
    checks_by_file = (
        checks.filter("field_no IS NOT NULL")
        .groupBy("file_id", "header_line_no")
        .agg(F.expr("collect_set(struct(check_name, column_name, field_no)) AS checks"))
    )
    violations = find_violating_records(
        area.records(materialize(checks_by_file)), rules
    )
    violations = materialize(violations.select(*_CHECK_KEYS, "line_no"))
    sampled_lines = materialize(
        get_top_n_rows(violations, _CHECK_KEYS, ["line_no"], SAMPLE_SIZE)
    )
    samples = (
        area.lines.join(sampled_lines, ["file_id", "line_no"])
        .groupBy(*_CHECK_KEYS)
        .agg(F.expr("collect_list(struct(place, line_no, line_text)) AS samples"))
    )
    violation_summary = (
        violations.groupBy(*_CHECK_KEYS)
        .agg(F.expr("count(*) AS violations"))
        .join(samples, _CHECK_KEYS)
    )
    results = salted_join(
        checks, violation_summary, _CHECK_KEYS, ["request_id"], "left"
    )
    key_cols = ["request_id", "column_name", "check_name"]
    results = materialize(
        results.selectExpr("*", _OBSERVED_EXPR).selectExpr(
            *key_cols, _STATUS_EXPR, "observed", "output_path", "samples"
        )
    )
    sample_rows = results.selectExpr(*key_cols, "output_path", "inline(samples)")
    save_table(sample_rows, join_path(output_path, "samples"), replace=True)
    return results.select(*key_cols, "status", "observed")


def _explode_request_checks(
    area: LandingArea, requests: DataFrame, rules: RuleBook
) -> DataFrame:
    """Return one row per request and check. A request that cannot run gets a single row with a null check."""
    files = area.catalog.select(
        "path", "file_id", "header_line_no", "header", "record_count"
    )
    requests_with_files = salted_join(
        parse_requests(requests), files, ["path"], ["request_id"], "left"
    )
    is_value_rule = F.col("check_name").isin([rule.name for rule in rules])
    return (
        requests_with_files.filter(
            "file_id IS NULL OR checks IS NULL OR size(checks) > 0"
        )
        .selectExpr("*", "inline_outer(if(file_id IS NULL, NULL, checks))")
        .withColumns(
            {
                "field_no": F.when(
                    is_value_rule, find_column_position("header", "column_name")
                ),
                "column_count": F.expr("size(coalesce(header, array()))"),
            }
        )
        .drop("path", "header", "checks")
    )


def requested_column_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every queued validation request against its landed file."""
    requests = read_table(spark, data_dir, "validation_requests")
    return run_requests(
        LandingArea.open(spark, data_dir), requests, new_folder_path(spark, "requests")
    )
