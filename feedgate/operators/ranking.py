"""Top-N rows per group, without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.columns import ColumnOrName, quoted


def get_top_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_column``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so each task shuffles at most ``n`` rows per group, however large the group is.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_column, row_number).filter(
        f"{quoted(rank_column)} <= {int(n)}"
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group, sorting by ``order_by`` descending with nulls last."""
    return get_top_n_rows(
        df, keys, [F.desc_nulls_last(quoted(name)) for name in order_by], 1, "_place"
    ).drop("_place")
