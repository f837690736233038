"""Running aggregates and lookback windows that scale to groups of any size.

A window partitioned only by the group keys sorts the entire group in one task. These operators
split each group into consecutive blocks, run the window per block, and combine the result with
the aggregate of the preceding blocks. Keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.columns import ColumnOrName
from feedgate.workspace import materialize

SortOrder = Sequence[ColumnOrName]

_ROWS_PER_BLOCK = 2_000


def running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    name: str,
    block: Column | None = None,
) -> DataFrame:
    """Add column ``name`` with the per-group cumulative sum of non-null ``value``, including the current row.

    ``order`` must be unique within a group. Pass ``block`` if you have an expression that increases
    monotonically with ``order`` and yields blocks of bounded size; otherwise block boundaries are sampled.
    """
    return _with_running_aggregate(
        rows,
        keys,
        order,
        value,
        name,
        block,
        F.sum,
        lambda offset, block_sum: F.zeroifnull(offset) + block_sum,
    )


def running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    name: str,
    block: Column | None = None,
) -> DataFrame:
    """Add column ``name`` with the running maximum of non-null ``value``. See :func:`running_sum`.

    If ``value`` is a struct that starts with the order columns, this forward-fills the latest row like an as-of join.
    """
    return _with_running_aggregate(
        rows, keys, order, value, name, block, F.max, F.greatest
    )


def running_min(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    name: str,
    block: Column | None = None,
) -> DataFrame:
    """Add the running minimum, like :func:`running_max`. In descending order, this backfills from the next row."""
    return _with_running_aggregate(
        rows, keys, order, value, name, block, F.min, F.least
    )


def with_previous_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    size: int,
    name: str,
    rows_per_block: int = _ROWS_PER_BLOCK,
) -> DataFrame:
    """Add column ``name`` with an array of ``value`` from up to ``size`` preceding rows in the group."""
    rows_per_block = max(rows_per_block, size)
    numbered_df = running_sum(rows, keys, order, F.lit(1), "_position")
    # Replicate the last rows of each block into the next one, so its first rows have a full lookback window.
    own_block = f"_position div {rows_per_block}"
    overlap_block = f"(_position + {size}) div {rows_per_block}"
    replicated_df = numbered_df.withColumn(
        "_stretch", F.expr(f"explode(sequence({own_block}, {overlap_block}))")
    )
    lookback_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy("_position")
        .rowsBetween(-size, -1)
    )
    return (
        replicated_df.withColumn(name, F.collect_list(value).over(lookback_window))
        .filter(f"_stretch = {own_block}")
        .drop("_position", "_stretch")
    )


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    name: str,
    block: Column | None,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    rows = rows.withColumn("_value", value)
    if block is None:
        # Range boundaries come from a random sample, so materialize to give both reads below the same blocks.
        blocks_df = materialize(
            rows.repartitionByRange(*keys, *order).withColumn(
                "_block", F.spark_partition_id()
            )
        )
    else:
        blocks_df = rows.withColumn("_block", block)
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(aggregate("_value").alias("_total"))
        .select(
            *keys,
            "_block",
            aggregate("_total").over(preceding_blocks_window).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks_df.join(prefix_aggregates_df, [*keys, "_block"], "left")
        .withColumn(
            name, combine(F.col("_carried"), aggregate("_value").over(running_window))
        )
        .drop("_value", "_block", "_carried")
    )
