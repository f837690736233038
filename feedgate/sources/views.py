"""Run user-supplied SQL against a DataFrame."""

from pyspark.sql import DataFrame


def query_view(df: DataFrame, view_name: str, statement: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view_name`` and run ``statement``, which may end in a semicolon.

    The view is inlined, so predicate pushdown and column pruning still apply to the source.
    """
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(statement)
