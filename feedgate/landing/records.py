"""Read landed records by column name and detect malformed lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.columns import with_column_no_inline
from feedgate.functions.csv_fields import (
    has_unclosed_quote,
    find_column_position,
    value_at,
)
from feedgate.sources.landing import LEADING_BOM_PATTERN, LandingArea
from feedgate.workspace import materialize


def select_by_header(area: LandingArea, columns: Sequence[str]) -> DataFrame:
    """Select ``file_id``, ``line_no`` and the given columns, resolved by name against each file's header.

    Columns missing from a file are null. Files with none of the columns are not read.
    """
    positions = F.array(
        *[find_column_position("header", F.lit(name)) for name in columns]
    )
    files = area.catalog.select(
        "file_id", "header_line_no", positions.alias("positions")
    )
    records = area.records(
        materialize(files.filter("size(array_compact(positions)) > 0"))
    )
    values = [
        value_at("fields", F.expr(f"positions[{index}]")).alias(name)
        for index, name in enumerate(columns)
    ]
    return records.select("file_id", "line_no", *values)


def find_malformed_records(area: LandingArea) -> DataFrame:
    """Return records that repeat the header, have an unclosed quote or have the wrong number of fields."""
    files = area.catalog.filter("record_count > 0")
    records = area.records(
        materialize(
            files.selectExpr(
                "file_id",
                "header_line_no",
                "header_text",
                "size(header) AS header_count",
            )
        )
    )
    problem = (
        F.when(
            F.regexp_replace("line_text", LEADING_BOM_PATTERN, "")
            == F.col("header_text"),
            "repeated_header",
        )
        .when(has_unclosed_quote("fields"), "unclosed_quote")
        .when(F.expr("field_count < header_count"), "too_few_fields")
        .when(F.expr("field_count > header_count"), "too_many_fields")
    )
    classified_df = with_column_no_inline(
        records.withColumn("field_count", F.size("fields")), "problem", problem
    )
    return classified_df.filter("problem IS NOT NULL").select(
        "file_id", "line_no", "problem", "field_count", "header_count", "line_text"
    )


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Name, Age and Address by header name, so that reordered or missing columns cannot misalign values."""
    people = select_by_header(
        LandingArea.open(spark, data_dir), ["Name", "Age", "Address"]
    )
    return people.toDF("file_id", "line_no", "name", "age", "address")


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ragged rows, truncated lines and repeated headers that header validation alone would miss."""
    return find_malformed_records(LandingArea.open(spark, data_dir))
