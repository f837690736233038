"""Deliver only the batches that pass validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import (
    BATCH_KEYS,
    NAME_REQUIRED_CHECK,
    AGE_NUMERIC_CHECK,
    RUN_DATE,
    BATCH_SUITE,
    read_contacts,
)
from feedgate.functions.paths import sanitize_path_segment
from feedgate.operators.evaluate import evaluate_suite
from feedgate.operators.skew import salted_join
from feedgate.plans.checks import PASSED
from feedgate.plans.suite import Suite
from feedgate.sinks.folders import read_feeds, write_feeds
from feedgate.storage import Storage, join_path
from feedgate.workspace import materialize, new_folder_path, save_table


def deliver_valid_batches(
    df: DataFrame,
    suite: Suite,
    destination: str,
    reports_dir: str,
    run_date: date,
    replace: bool = False,
) -> DataFrame:
    """Write the batches that pass ``suite`` to ``destination/<dataset>_YYYYMMDD.csv``, each in full or not at all.

    Rejected batches are listed with their failed checks in ``reports_dir/held_YYYYMMDD``. Returns the
    ``evaluate_suite`` result for every batch with its ``feed_name``, which is null for rejected batches.
    With ``replace``, a dataset's existing feed for that date is moved aside if all its batches are now rejected.
    """
    failed_checks_expr = f"filter(checks, check -> check.status != '{PASSED}')"
    feed_name_expr = f"dataset_name || '_{run_date:%Y%m%d}.csv'"
    results_df = evaluate_suite(df, suite, BATCH_KEYS)
    batches_df = materialize(
        results_df.selectExpr(
            "*",
            f"if(size({failed_checks_expr}) = 0, {feed_name_expr}, NULL) AS feed_name",
        )
    )
    failed_checks_df = batches_df.selectExpr(
        *BATCH_KEYS, f"inline({failed_checks_expr})"
    )
    save_table(
        failed_checks_df,
        join_path(reports_dir, f"held_{run_date:%Y%m%d}"),
        replace=True,
    )
    valid_batches_df = batches_df.filter("feed_name IS NOT NULL").select(*BATCH_KEYS)
    valid_rows_df = salted_join(
        df, valid_batches_df, BATCH_KEYS, ["row_id"], "left_semi"
    )
    written_feeds = write_feeds(
        valid_rows_df,
        F.expr(feed_name_expr),
        destination,
        replace=replace,
        columns=df.columns,
    )
    if replace:
        storage = Storage(df.sparkSession, destination)
        dataset_feeds = {
            feed
            for (feed,) in batches_df.select(
                sanitize_path_segment(F.expr(feed_name_expr))
            )
            .distinct()
            .collect()
        }
        storage.set_aside(
            destination,
            dataset_feeds.difference(written_feeds).intersection(
                storage.children(destination)
            ),
        )
    return batches_df


def validated_feed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the valid contact batches and return each batch's validation counts and delivered row count."""
    contacts_df = read_contacts(spark, data_dir)
    output_dir = new_folder_path(spark, "validated-delivery")
    feeds_dir = join_path(output_dir, "feeds")
    batches_df = deliver_valid_batches(
        contacts_df, BATCH_SUITE, feeds_dir, join_path(output_dir, "reports"), RUN_DATE
    )
    delivered_counts_df = (
        read_feeds(spark, feeds_dir, contacts_df.schema)
        .groupBy(*BATCH_KEYS)
        .agg(F.expr("count(*) AS delivered_rows"))
    )
    alias_by_check = {
        NAME_REQUIRED_CHECK: "missing_names",
        AGE_NUMERIC_CHECK: "bad_ages",
    }
    return batches_df.join(delivered_counts_df, list(BATCH_KEYS), "left").selectExpr(
        *BATCH_KEYS,
        "row_count",
        *[
            f"checks[{BATCH_SUITE.checks.index(check)}].observed AS {alias}"
            for check, alias in alias_by_check.items()
        ],
        "if(feed_name IS NULL, 'held', 'delivered') AS status",
        "feed_name",
        "coalesce(delivered_rows, 0) AS delivered_rows",
    )
