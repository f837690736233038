"""Column helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every element of an array that ``body`` iterates over.
    """
    return F.transform(F.array(value), body)[0]


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column with the same name."""
    temp_col = temp_column_name("fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
