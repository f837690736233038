"""Join aggregates back to their source rows when the join key may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.skew import MAX_SALT_BUCKETS, MIN_SLICE_ROWS, salted_join
from feedgate.workspace import materialize

COUNT_EXPR = "count(*) AS count"

_MAX_HOT_KEYS = 1024


def skew_join(df: DataFrame, counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join ``df`` to ``counts_df``, which must have one row per key with that key's row ``count``.

    The counts identify hot keys without an extra pass. Their rows are salted by ``doc_id`` to spread them across tasks.
    """
    counts_df = materialize(counts_df)
    hot_keys_df = (
        counts_df.filter(F.col("count") > MIN_SLICE_ROWS)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    n_salt_buckets = F.least(
        F.ceil(F.col("count") / MIN_SLICE_ROWS), F.lit(MAX_SALT_BUCKETS)
    )
    hot_keys = dict(hot_keys_df.select(F.xxhash64(*keys), n_salt_buckets).collect())
    return salted_join(df, counts_df, keys, ["doc_id"], hot_keys=hot_keys)
