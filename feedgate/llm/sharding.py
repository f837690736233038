"""Assign documents to size-balanced shards clustered by metadata, using the leaves of a k-d tree.

All nodes of a level are split in one pass. Each node is split on its widest dimension at the exact
byte-weighted median, computed with a range-partitioned running sum that scales to any node size. Ties
on that dimension are broken by id, so even heavily skewed values are split evenly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from feedgate.errors import ConfigurationError
from feedgate.functions.columns import quoted
from feedgate.llm.columns import temp_column_name
from feedgate.llm.corpus import read_corpus_table
from feedgate.operators.sequence import running_sum
from feedgate.operators.skew import salted_join
from feedgate.workspace import materialize, new_folder_path, save_table, scratch_tables

DIMENSIONS = ("lang", "source", "n_chars")


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``size``, ``text_crc32``, ``metadata``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus one; null text counts as empty. Nodes are split until the
    leaves reach ``target_bytes``; pass ``n_shards`` instead to fix the shard count. A node with an odd number
    of leaves is split in proportion to the leaves on each side. Slots are numbered from 0 in id order.

    A dimension's width in a node is normalized by its width in the whole corpus, using the value range for
    numbers and the distinct count for other types. Ties go to the first dimension. Nulls sort first and
    do not add to the width. Duplicate rows and rows with a null id each get their own slot. Shards may be
    empty if there are too few documents or one exceeds the shard size. Only metadata is shuffled.
    """
    if (
        (target_bytes is None) == (n_shards is None)
        or (target_bytes or n_shards) < 1
        or not dimensions
    ):
        raise ConfigurationError(
            "Give a dimension, and either target_bytes or n_shards as a positive number."
        )
    spark = documents.sparkSession
    output_path = new_folder_path(spark, "shards")
    with scratch_tables(spark):
        metadata = F.struct(*(F.col(quoted(name)) for name in dimensions)).alias(
            "metadata"
        )
        # Materialize the root's shard id: as a literal it would be constant-folded, leaving the first join without a key.
        df = materialize(
            documents.select(
                "doc_id",
                *_size_and_checksum_columns(),
                metadata,
                F.lit(0).alias("shard")
            )
        )
        axes = [
            _Axis(F.col("metadata")[field.name], field.dataType)
            for field in df.schema["metadata"].dataType
        ]
        total_bytes, *global_widths = df.agg(
            F.zeroifnull(F.sum("size")), *(axis.width for axis in axes)
        ).first()
        n_shards = n_shards or max(1, math.ceil(total_bytes / target_bytes))
        df = df.withColumn("n_leaves", F.lit(n_shards))
        for _ in range((n_shards - 1).bit_length()):
            df = materialize(_split_nodes(df, axes, global_widths))
        numbered_df = running_sum(
            df,
            ["shard"],
            ["doc_id", "text_crc32", "size", "metadata"],
            F.lit(1),
            "slot",
        )
        return save_table(
            numbered_df.withColumn("slot", F.col("slot") - 1).drop("n_leaves"),
            output_path,
        )


def compute_shard_stats(assignment: DataFrame) -> DataFrame:
    """Return each shard's row count, byte size and min/max per dimension, for data skipping."""
    dimensions = assignment.schema["metadata"].dataType.names
    bounds = {
        alias: F.struct(
            *(agg_func(F.col("metadata")[name]).alias(name) for name in dimensions)
        ).alias(alias)
        for alias, agg_func in (("least", F.min), ("greatest", F.max))
    }
    return assignment.groupBy("shard").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("size"), *bounds.values()
    )


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> DataFrame:
    """Write the documents to the new directory ``path`` as Parquet, partitioned by ``shard`` and sorted by id.

    An existing ``shard`` column is replaced. Duplicate rows are all written to the lowest of their assigned shards.
    """
    join_key = temp_column_name("key")
    shards_df = assignment.groupBy(
        F.struct("doc_id", "size", "text_crc32").alias(join_key)
    ).agg(F.min("shard").alias("shard"))
    joined_df = (
        documents.drop("shard")
        .withColumn(join_key, F.struct("doc_id", *_size_and_checksum_columns()))
        .join(shards_df, join_key)
        .drop(join_key)
    )
    sorted_df = joined_df.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    return save_table(sorted_df, path, partition_by=["shard"])


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to eight size-balanced shards, clustered by language, source and length."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards=8
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _size_and_checksum_columns() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    return [
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    ]


class _Axis:
    """Expressions for one dimension: a width aggregate and a sort key with the same type for all dimensions."""

    def __init__(self, column: Column, data_type):
        if isinstance(data_type, NumericType | BooleanType):
            number = column.cast("double")
            text = F.lit(None).cast("string")
            finite = F.when(F.abs(number) < math.inf, number / 2)
            self.width = F.zeroifnull(F.max(finite) - F.min(finite))
        else:
            number = F.lit(None).cast("double")
            text = column.cast("string")
            self.width = F.greatest(F.approx_count_distinct(text) - 1, F.lit(0))
        self.position = F.struct(number.alias("number"), text.alias("text"))


def _split_nodes(
    df: DataFrame, axes: list[_Axis], global_widths: list[float]
) -> DataFrame:
    """Split every node in two. A node covers ``n_leaves`` consecutive shards starting at ``shard``."""
    relative_widths = F.array(
        *(
            axis.width / float(global_width or 1)
            for axis, global_width in zip(axes, global_widths)
        )
    )
    widest_axis = F.array_position(relative_widths, F.array_max(relative_widths)) - 1
    nodes_df = materialize(
        df.groupBy("shard").agg(
            F.sum("size").alias("node_size"), widest_axis.alias("axis")
        )
    )
    sort_key = F.array(*(axis.position for axis in axes))[F.col("axis")]
    joined_df = salted_join(
        df, nodes_df, ["shard"], ["doc_id", "text_crc32"]
    ).withColumn("position", sort_key)
    order_by = ["position", "doc_id", "text_crc32", "size", "metadata"]
    cumulative_df = running_sum(
        joined_df, ["shard"], order_by, F.col("size"), "size_so_far"
    )
    n_left = F.shiftright(F.col("n_leaves") + 1, 1)
    is_left = F.col("size_so_far") - F.col("size") / 2 <= F.col("node_size") * (
        n_left / F.col("n_leaves")
    )
    return cumulative_df.withColumns(
        {
            "shard": F.when(is_left, F.col("shard")).otherwise(F.col("shard") + n_left),
            "n_leaves": F.when(is_left, n_left).otherwise(F.col("n_leaves") - n_left),
        }
    ).select(*df.columns)
