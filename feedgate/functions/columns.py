"""Helpers for referencing and combining columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats any dots, spaces or backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but prevent it from being inlined into later filters.

    Predicate pushdown would copy the expression into every reference in the filter, repeating the
    work and growing the generated method past the JVM's JIT compilation limit. Spark cannot inline
    the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none.

    Builds a balanced tree because a chain of a few hundred terms overflows the stack in Spark's analyzer.
    """
    terms = list(conditions) or [F.lit(False)]
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return any_of(terms[:middle]) | any_of(terms[middle:])
