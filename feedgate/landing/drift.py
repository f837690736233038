"""Schema drift detection: find files whose header differs from the most common one in their folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.values import fold_spelling
from feedgate.operators.skew import salted_join
from feedgate.sources.landing import LandingArea


def get_most_common_headers(headers: DataFrame) -> DataFrame:
    """Return the most common header in each folder, breaking ties by lowest ``file_id``."""
    counts = headers.groupBy("folder", "header").agg(
        F.expr("count(*) AS files"), F.expr("min(file_id) AS first_id")
    )
    return counts.groupBy("folder").agg(
        F.expr("min_by(header, struct(-files, first_id)) AS usual")
    )


def detect_header_drift(area: LandingArea) -> DataFrame:
    """Return each file with header drift, with its ``drift`` type and the ``added`` and ``removed`` column names."""
    headers = area.catalog.filter("header IS NOT NULL").selectExpr(
        "folder", "file_id", "transform(header, name -> coalesce(name, '')) AS header"
    )
    drift_type = (
        F.when(F.expr("sort_array(header) = sort_array(usual)"), "reordered")
        .when(
            F.transform("header", fold_spelling) == F.transform("usual", fold_spelling),
            "respelled",
        )
        .when(F.expr("size(removed) = 0"), "extended")
        .when(F.expr("size(added) = 0"), "reduced")
        .otherwise("different")
    )
    return (
        salted_join(headers, get_most_common_headers(headers), ["folder"], ["file_id"])
        .filter("header != usual")
        .selectExpr(
            "*",
            "array_except(header, usual) AS added",
            "array_except(usual, header) AS removed",
        )
        .select("file_id", "folder", drift_type.alias("drift"), "added", "removed")
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files whose columns could be misaligned if their folder were read by position."""
    return detect_header_drift(LandingArea.open(spark, data_dir))
