"""Tests that operators return exact results and balance partitions when one hot key holds a third of all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedgate.operators.ranking import get_latest_rows, get_top_n_rows
from feedgate.operators.sequence import (
    running_max,
    running_min,
    running_sum,
    with_previous_values,
)
from feedgate.operators.skew import find_hot_keys, salted_join, with_group_totals
from feedgate.store.lineage import trace_copy_lineage
from tests.support import get_physical_plan, collect_sorted, settings

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def ordered_window():
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture
def rows(spark):
    return spark.range(6000, numPartitions=5).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 500) AS key",
        "pmod(hash(id), 40) AS time",
        "nullif(pmod(hash(id, 1), 9), 0) AS value",
    )


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    rows = rows.withColumn("key", F.expr("if(id % 5 = 1, NULL, key)"))
    lookup_df = spark.range(600).selectExpr("id % 400 AS key", "id AS found")
    hot_keys = find_hot_keys(rows, ["key"], min_slice_rows=100)
    assert len(hot_keys) == 2
    assert collect_sorted(
        salted_join(rows, lookup_df, ["key"], ["id"], how, hot_keys)
    ) == collect_sorted(rows.join(lookup_df, "key", how))


def test_salted_join_rejects_mismatched_key_types(spark, rows):
    with pytest.raises(ValueError, match="same types"):
        salted_join(rows, spark.range(5).selectExpr("int(id) AS key"), ["key"], ["id"])


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(900_000).selectExpr("id", "if(id % 3 = 0, 0, id % 5000) AS key")
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        assert max_partition_fraction(df.join(df.groupBy("key").count(), "key")) > 0.33
        assert (
            max_partition_fraction(with_group_totals(df, ["key"], ["id"], F.count("*")))
            < 0.25
        )


@pytest.mark.parametrize("block", [None, "time div 7"])
def test_running_aggregates_match_window_functions(spark, rows, block):
    block = block and F.expr(block)
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        for running_func, agg_func, value in (
            (running_sum, F.sum, F.zeroifnull("value")),
            (running_max, F.max, F.col("value")),
            (running_min, F.min, F.col("value")),
        ):
            actual_df = running_func(
                rows, ["key"], ["time", "id"], value, "so_far", block
            ).select("id", "so_far")
            assert collect_sorted(actual_df) == collect_sorted(
                rows.select("id", agg_func(value).over(ordered_window()))
            )


def test_single_group_with_tied_times_is_split_across_partitions(spark):
    df = spark.range(20_000).selectExpr("id", "0 AS key", "0 AS time")
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        assert (
            max_partition_fraction(
                running_sum(df, ["key"], ["time", "id"], F.lit(1), "n").filter("n > 0")
            )
            < 0.6
        )


@pytest.mark.parametrize("rows_per_block", [3, 10, 64])
def test_previous_values_match_window_function(rows, rows_per_block):
    actual_df = with_previous_values(
        rows, ["key"], ["time", "id"], F.col("id"), 10, "earlier", rows_per_block
    )
    expected_df = rows.select(
        "id", F.collect_list("id").over(ordered_window().rowsBetween(-10, -1))
    )
    assert collect_sorted(actual_df.select("id", "earlier")) == collect_sorted(
        expected_df
    )


def test_latest_and_top_n_apply_partial_limit_before_shuffle(rows):
    latest_df = get_latest_rows(rows, ["key"], ["value", "id"])
    for result_df in (latest_df, get_top_n_rows(rows, ["key"], ["value"], 10)):
        assert "Partial" in get_physical_plan(result_df).split("Exchange")[1]
    sorted_rows = sorted(rows.collect(), key=lambda row: (row.value or -1, row.id))
    assert {row.key: row.id for row in latest_df.collect()} == {
        row.key: row.id for row in sorted_rows
    }


def test_traces_multi_hop_lineage_with_skewed_source_path(spark):
    events_df = spark.range(1, 90_000).selectExpr(
        "id AS event_id",
        "TIMESTAMP_NTZ '2023-08-31 00:00:00' AS happened_at",
        "if(id = 1, 'put', 'copy') AS operation",
        "string(id) AS path",
        "string(least(id - 1, 5)) AS source_path",
    )
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        hop_counts_df = (
            trace_copy_lineage(events_df)
            .groupBy("root_event_id", "traced", "hops")
            .count()
        )
        assert collect_sorted(hop_counts_df) == [
            *[(1, True, hops, 1) for hops in (1, 2, 3, 4)],
            (1, True, 5, 89_994),
        ]
