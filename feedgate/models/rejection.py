"""Predict which landed files will be rejected, using operator reviews as labels."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.csv_fields import field_value
from feedgate.functions.values import is_castable_to_double
from feedgate.landing.drift import get_most_common_headers
from feedgate.operators.skew import salted_join
from feedgate.sources.landing import LandingArea
from feedgate.sources.tables import read_table
from feedgate.workspace import materialize, new_folder_path

# Features compare a file with the rest of its folder rather than with the rule file, so folders with
# missing or incorrect rules can still be scored. Square-root and log transforms dampen outliers.
FEATURES = {
    "lacks_usual_columns": "header IS NULL OR size(array_except(usual, header)) > 0",
    "columns_moved": "size(array_except(usual, header)) = 0 AND slice(header, 1, size(usual)) != usual",
    "has_extra_columns": "size(header) > size(usual)",
    "nearly_empty": "record_count < 2",
    "ragged_lines": "ln(1 + ragged)",
    "ragged_share": "sqrt(try_divide(ragged, record_count))",
    "null_share": "sqrt(1 - try_divide(filled, record_count * size(header)))",
    "non_numeric_share": "sqrt(try_divide(non_numbers, numbers_expected))",
}
# A column is inferred to be numeric if more than this fraction of its non-null values in the folder are numbers.
_MIN_NUMERIC_RATIO = 0.7
_RIDGE_PENALTY = 3.0


def extract_file_features(area: LandingArea) -> DataFrame:
    """Return ``file_id``, ``landed_at`` and a ``features`` array per catalog file, scanning its records once."""
    files_with_header = area.catalog.filter("header IS NOT NULL")
    files = salted_join(
        area.catalog,
        get_most_common_headers(files_with_header),
        ["folder"],
        ["file_id"],
        "left",
    )
    features_sql = ", ".join(
        f"coalesce(double({expression}), 0D)" for expression in FEATURES.values()
    )
    return files.join(_count_value_errors(area), "file_id", "left").selectExpr(
        "file_id", "landed_at", f"array({features_sql}) AS features"
    )


def _count_value_errors(area: LandingArea) -> DataFrame:
    """Count ragged rows, non-null fields and non-numeric values in numeric columns for each file with records."""
    file_metadata = area.catalog.selectExpr(
        "file_id", "header_line_no", "size(header) AS header_count"
    )
    cells = area.records(file_metadata).selectExpr(
        "file_id",
        "size(fields) != header_count AS ragged",
        "posexplode(slice(fields, 1, header_count)) AS (index, raw_field)",
    )
    field_counts = (
        cells.withColumn("value", field_value("raw_field"))
        .groupBy("file_id", "index")
        .agg(
            F.count_if("ragged").alias("ragged"),
            F.count("value").alias("filled"),
            F.count_if(is_castable_to_double("value")).alias("numbers"),
        )
    )
    column_names = area.catalog.selectExpr(
        "file_id", "folder", "posexplode(header) AS (index, name)"
    )
    column_stats = materialize(field_counts.join(column_names, ["file_id", "index"]))
    numeric_columns = (
        column_stats.groupBy("folder", "name")
        .agg(F.expr(f"sum(numbers) > {_MIN_NUMERIC_RATIO} * sum(filled) AS is_numeric"))
        .filter("is_numeric")
    )
    return (
        salted_join(
            column_stats, numeric_columns, ["folder", "name"], ["file_id"], "left"
        )
        .groupBy("file_id")
        .agg(
            F.expr("max(ragged) AS ragged"),
            F.expr("sum(filled) AS filled"),
            F.expr("sum(if(is_numeric, filled - numbers, 0)) AS non_numbers"),
            F.expr("sum(if(is_numeric, filled, 0)) AS numbers_expected"),
        )
    )


def train_rejection_model(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression of ``rejected`` on ``features`` and save it.

    If either class is missing from the examples, the saved model scores every file 0.5.
    """
    n_examples, n_classes = examples.agg(
        F.count("rejected"), F.count_distinct("rejected")
    ).first()
    if n_classes < 2:
        zero_features_sql = f"array_repeat(0D, {len(FEATURES)}) AS features"
        examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
            zero_features_sql, "id = 1 AS rejected"
        )
        n_examples = 2
    training_df = examples.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("rejected").cast("double"),
        }
    )
    LogisticRegression(regParam=_RIDGE_PENALTY / n_examples, family="binomial").fit(
        training_df
    ).save(model_path)


def score_files(features: DataFrame, model_path: str) -> DataFrame:
    """Add ``reject_probability`` by inlining the saved model's coefficients into a column expression."""
    model = LogisticRegressionModel.load(model_path)
    dot_product_sql = " + ".join(
        f"{float(weight)}D * features[{index}]"
        for index, weight in enumerate(model.coefficients)
    )
    # Round away floating-point noise that depends on the order in which tasks summed the gradients.
    probability_sql = (
        f"round(1 / (1 + exp(-({float(model.intercept)}D + {dot_product_sql}))), 6)"
    )
    return features.withColumn("reject_probability", F.expr(probability_sql))


def rank_by_risk(
    area: LandingArea, labels: DataFrame, training_end: date, model_path: str
) -> DataFrame:
    """Train on the labeled files that landed before ``training_end``, then score all files with the saved model."""
    subset_sql = f"""CASE
        WHEN rejected IS NULL THEN 'unlabelled'
        WHEN date(landed_at) < DATE '{training_end}' THEN 'train'
        ELSE 'test' END AS subset"""
    files = materialize(
        extract_file_features(area)
        .join(labels, "file_id", "left")
        .selectExpr("*", subset_sql)
    )
    train_rejection_model(files.filter("subset = 'train'"), model_path)
    return score_files(files, model_path).select(
        "file_id", "subset", "reject_probability"
    )


def file_rejection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every landed file so that operators can review the highest-risk files first."""
    area = LandingArea.open(spark, data_dir)
    labels = read_table(spark, data_dir, "file_reviews")
    return rank_by_risk(
        area, labels, date(2023, 7, 15), new_folder_path(spark, "rejection-model")
    )
