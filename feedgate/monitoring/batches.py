"""Compare each batch with the earlier batches of its dataset.

The number of batches grows with the data and can be heavily skewed toward one dataset, so batches
are ordered block by block rather than in a single window partition per dataset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import (
    BATCH_KEYS,
    MIN_ROWS_CHECK,
    TEXT_COLUMNS,
    ROW_SUITE,
    read_contacts,
)
from feedgate.functions.digests import unordered_digest
from feedgate.operators.evaluate import aggregate_violations
from feedgate.operators.sequence import running_sum, with_previous_values
from feedgate.operators.skew import with_group_totals
from feedgate.plans.suite import Suite
from feedgate.workspace import materialize

_ARRIVAL_ORDER = ("landed_at", "batch_id")


def summarize_batches(df: DataFrame, suite: Suite) -> DataFrame:
    """Return the earliest ``landed_at``, the ``row_count`` and the ``invalid_rows`` count of each batch."""
    batch_stats = aggregate_violations(
        df, suite, BATCH_KEYS, F.min("landed_at").alias("landed_at")
    )
    return batch_stats.select(*BATCH_KEYS, "landed_at", "row_count", "invalid_rows")


def find_failure_streaks(
    batches: DataFrame, min_rows: int, min_length: int = 2
) -> DataFrame:
    """Find maximal streaks of consecutive batches that have an invalid row or fewer than ``min_rows`` rows."""
    flagged_batches = batches.selectExpr(
        "*", f"invalid_rows > 0 OR row_count < {int(min_rows)} AS failed"
    )
    # Gaps and islands: a streak and the batch that ends it share the same count of preceding passed batches.
    with_pass_counts = running_sum(
        flagged_batches,
        ["dataset_name"],
        _ARRIVAL_ORDER,
        F.expr("int(NOT failed)"),
        "passed_so_far",
    )
    streaks = with_pass_counts.groupBy(
        "dataset_name", F.expr("passed_so_far - int(NOT failed) AS passed_before")
    ).agg(
        F.expr("min(if(failed, struct(landed_at, batch_id), NULL)) AS first"),
        F.expr("max(if(failed, struct(landed_at, batch_id), NULL)) AS last"),
        F.expr("count_if(failed) AS batch_count"),
        F.expr("sum(invalid_rows) AS invalid_rows"),
        F.expr("max(if(failed, NULL, landed_at)) AS recovered_at"),
    )
    return streaks.filter(F.col("batch_count") >= min_length).selectExpr(
        "dataset_name",
        "first.batch_id AS first_batch_id",
        "last.batch_id AS last_batch_id",
        "first.landed_at AS started_at",
        "batch_count",
        "invalid_rows",
        "recovered_at",
    )


def find_regressions(batches: DataFrame, history_size: int = 10) -> DataFrame:
    """Flag batches whose invalid rate is over 0.1 above the recent rate, or size is under 25% of the recent median."""
    with_history = with_previous_values(
        batches,
        ["dataset_name"],
        _ARRIVAL_ORDER,
        F.struct("row_count", "invalid_rows"),
        history_size,
        "history",
    )
    history_stats = with_history.selectExpr(
        "*",
        "aggregate(history, 0L, (total, batch) -> total + batch.row_count) AS past_rows",
        "aggregate(history, 0L, (total, batch) -> total + batch.invalid_rows) AS past_invalid",
        "sort_array(history.row_count) AS sizes",
    )
    median_sql = "(get(sizes, int((size(sizes) - 1) div 2)) + get(sizes, int(size(sizes) div 2))) / 2"
    # Cross-multiply as decimals to compare the rates exactly; doubles would lose precision and bigints overflow.
    row_count_sql = "CAST(row_count AS decimal(17))"
    invalid_rows_sql = "CAST(invalid_rows AS decimal(17))"
    return history_stats.selectExpr(
        *BATCH_KEYS,
        "row_count",
        "invalid_rows / row_count AS invalid_rate",
        "try_divide(past_invalid, past_rows) AS usual_rate",
        f"{median_sql} AS usual_rows",
        f"{invalid_rows_sql} * (10 * past_rows) > {row_count_sql} * (10 * past_invalid + past_rows) AS rate_jump",
        "coalesce(4 * row_count < usual_rows, false) AS size_drop",
    )


def find_duplicate_batches(df: DataFrame, compare_columns: Sequence[str]) -> DataFrame:
    """Find batches with the same multiset of records as an earlier batch of their dataset, ignoring row order.

    Each record is hashed before the shuffle, and each batch is reduced to a digest of its record hashes.
    """
    record_hash = F.sha2(F.to_json(F.struct(*compare_columns)), 256).alias("record")
    record_counts = df.groupBy(*BATCH_KEYS, record_hash).agg(
        F.expr("count(*) AS copies"), F.expr("min(landed_at) AS landed_at")
    )
    batch_digests = (
        record_counts.withColumn("hash", F.expr("sha2(record || copies, 256)"))
        .groupBy(*BATCH_KEYS)
        .agg(
            F.expr("min(landed_at) AS landed_at"),
            F.expr("sum(copies) AS row_count"),
            unordered_digest("hash").alias("digest"),
        )
    )
    earliest_batch = F.expr("min(struct(landed_at, batch_id)) AS original")
    return (
        with_group_totals(
            materialize(batch_digests),
            ["dataset_name", "digest"],
            ["batch_id"],
            earliest_batch,
        )
        .filter("batch_id != original.batch_id")
        .selectExpr(
            *BATCH_KEYS,
            "original.batch_id AS original_batch_id",
            "row_count",
            "landed_at",
        )
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's streaks of two or more failed batches, with their recovery times."""
    return find_failure_streaks(
        summarize_batches(read_contacts(spark, data_dir), ROW_SUITE),
        MIN_ROWS_CHECK.expected,
    )


def batch_quality_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch with the previous ten batches of its dataset."""
    return find_regressions(
        summarize_batches(read_contacts(spark, data_dir), ROW_SUITE)
    )


def resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches resent under a new ID, to avoid counting and forwarding them twice."""
    return find_duplicate_batches(read_contacts(spark, data_dir), TEXT_COLUMNS)
