"""Match the fields of files with renamed or missing headers to expected columns by their value patterns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.columns import ColumnOrName
from feedgate.functions.values import fold_spelling
from feedgate.landing.column_types import cells, header_fields
from feedgate.landing.rule_entries import read_datasets
from feedgate.operators.skew import salted_join
from feedgate.sources.landing import LandingArea
from feedgate.workspace import materialize

MIN_SIMILARITY = 0.2

# Greedy one-to-one assignment: take the highest-ranked pairs first, using each field and column at most once.
_GREEDY_ASSIGNMENT_SQL = """aggregate(
    sort_array(candidates, false),
    slice(candidates, 1, 0),
    (taken, next) -> if(
        exists(taken, pair -> pair.place = next.place OR pair.column_name = next.column_name),
        taken,
        array_append(taken, next)))"""


def to_shape_pattern(text: ColumnOrName) -> Column:
    """Replace each digit with 9 and each run of letters with A or a, e.g. "12 Elm Road" becomes "99 Aa Aa"."""
    uppercase_masked = F.regexp_replace(text, r"\p{Lu}+", "A")
    return F.translate(
        F.regexp_replace(uppercase_masked, r"[\p{L}&&[^A]]+", "a"),
        "012345678",
        "999999999",
    )


def match_columns(
    area: LandingArea, datasets: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """For files that are missing an expected column, map each field to its most likely column.

    A column's profile is the distribution of its shape patterns across the folder's files that contain
    it under its expected name; columns found in no file are excluded. Fields are matched by 'name', then
    by 'spelling' (ignoring case and spaces), then by 'content', where ``confidence`` is the Bhattacharyya
    coefficient of the two distributions. A field with no sufficiently similar column stays unmatched.
    """
    fields = header_fields(area.catalog, "folder").withColumnRenamed(
        "column_name", "header_name"
    )
    shape_counts = (
        cells(area)
        .groupBy(
            "file_id", "field_no", F.xxhash64(to_shape_pattern("value")).alias("shape")
        )
        .count()
    )
    shape_counts = materialize(shape_counts.join(fields, ["file_id", "field_no"]))
    expected_columns = datasets.selectExpr(
        "dataset", "folder", "explode(expected_columns) AS column_name"
    )
    profiles = materialize(_compute_shape_distributions(shape_counts, expected_columns))
    profiled_columns = profiles.groupBy("dataset", "folder").agg(
        F.expr("collect_set(column_name) AS columns")
    )
    files = salted_join(area.catalog, profiled_columns, ["folder"], ["file_id"])
    incomplete_files = files.filter("size(array_except(columns, header)) > 0")
    source_fields = materialize(
        header_fields(incomplete_files, "dataset", "columns").withColumnRenamed(
            "column_name", "header_name"
        )
    )
    candidates = _match_by_name(source_fields).unionByName(
        _match_by_content(source_fields, shape_counts, profiles, min_similarity)
    )
    sort_key_sql = (
        "struct(strength, confidence, -field_no AS place, column_name, method)"
    )
    assignments = (
        candidates.groupBy("dataset", "file_id")
        .agg(F.expr(f"collect_list({sort_key_sql}) AS candidates"))
        .selectExpr("dataset", "file_id", f"inline({_GREEDY_ASSIGNMENT_SQL})")
        .withColumn("field_no", F.expr("-place"))
    )
    return source_fields.join(
        assignments, ["dataset", "file_id", "field_no"], "left"
    ).selectExpr(
        "dataset",
        "file_id",
        "field_no",
        "header_name",
        "column_name AS matched_column",
        "method",
        "confidence",
    )


def _compute_shape_distributions(
    shape_counts: DataFrame, expected_columns: DataFrame
) -> DataFrame:
    """Return the relative frequency of each shape pattern per dataset and expected column."""
    column_keys = ["folder", "column_name"]
    column_shapes = shape_counts.withColumnRenamed("header_name", "column_name")
    frequencies = column_shapes.groupBy(*column_keys, "shape").agg(
        F.expr("sum(count) AS seen")
    )
    totals = expected_columns.join(
        column_shapes.groupBy(*column_keys).agg(F.expr("sum(count) AS total")),
        column_keys,
    )
    return salted_join(frequencies, totals, column_keys, ["shape"]).selectExpr(
        "dataset", *column_keys, "shape", "seen / total AS share"
    )


def _match_by_name(source_fields: DataFrame) -> DataFrame:
    pairs = source_fields.selectExpr(
        "dataset",
        "file_id",
        "field_no",
        "header_name",
        "explode(columns) AS column_name",
    )
    return pairs.filter(
        fold_spelling("header_name") == fold_spelling("column_name")
    ).selectExpr(
        "dataset",
        "file_id",
        "field_no",
        "column_name",
        "if(header_name = column_name, 2, 1) AS strength",
        "if(header_name = column_name, 'name', 'spelling') AS method",
        "1D AS confidence",
    )


def _match_by_content(
    source_fields: DataFrame,
    shape_counts: DataFrame,
    profiles: DataFrame,
    min_similarity: float,
) -> DataFrame:
    field_keys = ["dataset", "file_id", "field_no"]
    field_shapes = materialize(
        shape_counts.join(
            source_fields.select(*field_keys), ["file_id", "field_no"]
        ).select(*field_keys, "shape", "count")
    )
    totals = field_shapes.groupBy(*field_keys).agg(F.expr("sum(count) AS total"))
    shared_shapes = salted_join(
        field_shapes, profiles.drop("folder"), ["dataset", "shape"], ["file_id"]
    )
    overlaps = shared_shapes.groupBy(*field_keys, "column_name").agg(
        F.expr("sum(sqrt(count * share)) AS overlap")
    )
    return (
        overlaps.join(totals, field_keys)
        .withColumn("confidence", F.expr("round(overlap / sqrt(total), 6)"))
        .selectExpr(
            *field_keys,
            "column_name",
            "0 AS strength",
            "'content' AS method",
            "confidence",
        )
        .filter(F.col("confidence") >= min_similarity)
    )


def renamed_column_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each field of a file with renamed or missing headers to its expected column."""
    return match_columns(
        LandingArea.open(spark, data_dir), read_datasets(spark, data_dir)
    )
