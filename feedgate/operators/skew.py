"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import quoted

MIN_SLICE_ROWS = 20_000
MAX_SALT_BUCKETS = 4096
_MAX_TRACKED_HOT_KEYS = 1024

# Maps each hot key's hash to its number of salt buckets. At most _MAX_TRACKED_HOT_KEYS entries.
HotKeys = dict[int, int]


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_slice_rows: int = MIN_SLICE_ROWS
) -> HotKeys:
    """Find the most frequent keys, including null, with a single-pass sketch that shuffles no input rows."""
    spark = df.sparkSession
    # A single task merges the sketches, so their number must scale with cluster size rather than data size.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    top_k_sql = (
        f"approx_top_k(key, {_MAX_TRACKED_HOT_KEYS}, {8 * _MAX_TRACKED_HOT_KEYS})"
    )
    key_hashes_df = df.selectExpr(f"{_hash_sql(keys)} AS key").coalesce(num_partitions)
    row_count, top_keys = key_hashes_df.selectExpr("count(*)", top_k_sql).first()
    rows_per_bucket = max(min_slice_rows, row_count / MAX_SALT_BUCKETS)
    return {
        key: math.ceil(count / rows_per_bucket)
        for key, count in top_keys
        if count > rows_per_bucket
    }


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a file-based table is the total size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup_df, keys, how)``, salting the hot keys of ``df`` to spread them across tasks.

    ``spread_by`` names columns that distinguish rows with the same join key. The salt is a hash of
    those columns rather than a random number, so a row gets the same salt when a task is retried.
    Only the lookup rows of hot keys are replicated. Falls back to a plain join if there are no hot
    keys or the lookup table is small enough to broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched lookup rows of hot keys."
        )
    if any(
        df.schema[key].simpleString() != lookup_df.schema[key].simpleString()
        for key in keys
    ):
        raise ValueError(
            "The keys must have the same types on both sides, or equal keys would hash differently."
        )
    if hot_keys is None:
        hot_keys = {} if is_broadcastable(lookup_df) else find_hot_keys(df, keys)
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    hot_hashes_sql = ", ".join(f"{key}L" for key in hot_keys)
    map_entries_sql = ", ".join(f"{key}L, {count}" for key, count in hot_keys.items())
    # Map lookups are linear scans, so check set membership first to skip them for keys that are not hot.
    num_buckets_sql = f"if({_hash_sql(keys)} IN ({hot_hashes_sql}), element_at(map({map_entries_sql}), {_hash_sql(keys)}), 1)"
    salted_df = df.withColumn(
        "_slice", F.expr(f"int(pmod({_hash_sql(spread_by)}, {num_buckets_sql}))")
    )
    replicated_df = lookup_df.withColumn(
        "_slice", F.expr(f"explode(sequence(0, {num_buckets_sql} - 1))")
    )
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop("_slice")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], *totals: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window but without shuffling a whole group to one task.

    ``df`` is read three times, so materialize it if it is expensive to compute. Keys must not be null.
    """
    return salted_join(df, df.groupBy(*keys).agg(*totals), keys, spread_by)


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns))})"
