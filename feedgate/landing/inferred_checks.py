"""Value checks that use each landed file's inferred column types, so numbers are validated by value, not format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions import values
from feedgate.functions.columns import with_column_no_inline
from feedgate.functions.csv_fields import value_at
from feedgate.landing.record_checks import resolve_check_positions
from feedgate.landing.rule_entries import read_datasets
from feedgate.operators.skew import salted_join
from feedgate.plans.checks import ERROR, FAILED, PASSED
from feedgate.plans.rules import IS_NUMERIC, MANDATORY_VALUES, NUMERIC_VALUES
from feedgate.sources.landing import LandingArea
from feedgate.workspace import materialize

_INFERRED_TYPE_EXPR = """CASE
    WHEN field_no IS NULL THEN NULL
    WHEN n_values > 0 AND n_integers = n_values THEN 'integer'
    WHEN n_values > 0 AND n_doubles = n_values THEN 'double'
    ELSE 'other' END AS inferred_type"""
_OBSERVED_EXPR = f"""CASE
    WHEN field_no IS NULL THEN NULL
    WHEN check_name = '{MANDATORY_VALUES.name}' THEN n_records - n_values
    WHEN check_name = '{NUMERIC_VALUES.name}' THEN n_records - n_doubles
    WHEN inferred_type = 'other' THEN n_values - n_plain
    ELSE n_values - n_finite END AS observed"""
_APPLIED_RULES_EXPR = f"if(check_name = '{NUMERIC_VALUES.name}', array(check_name, '{IS_NUMERIC.name}'), array(check_name))"


def check_inferred_values(area: LandingArea, datasets: DataFrame) -> DataFrame:
    """Return the column's ``inferred_type``, violation count and status per dataset, file and value check.

    ``is_numeric`` runs on every column that has a ``numeric_values`` check. In integer and double columns it
    flags only NaN and infinite values. A single aggregation yields the counts for the type and all check results.
    """
    files = salted_join(
        area.catalog, datasets.filter("size(value_checks) > 0"), ["folder"], ["file_id"]
    )
    checks = files.select(
        "dataset",
        "file_id",
        "header_line_no",
        F.inline(resolve_check_positions("value_checks", "header")),
    )
    checks = materialize(checks)
    checks_by_file = checks.filter("field_no IS NOT NULL").groupBy(
        "file_id", "header_line_no"
    )
    records = area.records(
        materialize(checks_by_file.agg(F.collect_set("field_no").alias("wanted")))
    )
    cells = records.select("file_id", "fields", F.explode("wanted").alias("field_no"))
    cells = with_column_no_inline(cells, "value", value_at("fields", "field_no"))
    count_exprs = {
        "n_records": F.count("*"),
        "n_values": F.count("value"),
        "n_integers": F.count_if(F.col("value").rlike(r"\A[+-]?[0-9]{1,38}\z")),
        "n_doubles": F.count("number"),
        "n_finite": F.count_if(values.is_finite("number")),
        "n_plain": F.count_if(values.is_plain_number("value")),
    }
    cells_by_column = cells.withColumn("number", values.as_double("value")).groupBy(
        "file_id", "field_no"
    )
    column_stats = cells_by_column.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    status_expr = f"if(observed IS NULL, '{ERROR}', if(observed = 0, '{PASSED}', '{FAILED}')) AS status"
    return (
        checks.join(column_stats, ["file_id", "field_no"], "left")
        .fillna(0, list(count_exprs))
        .withColumn("check_name", F.explode(F.expr(_APPLIED_RULES_EXPR)))
        .selectExpr(
            "dataset",
            "file_id",
            "check_name",
            "column_name",
            _INFERRED_TYPE_EXPR,
            _OBSERVED_EXPR,
            status_expr,
        )
    )


def inferred_type_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each dataset's value checks on its landed files, using column types inferred per file."""
    return check_inferred_values(
        LandingArea.open(spark, data_dir), read_datasets(spark, data_dir)
    )
