"""Byte-level file operations that run inside Spark tasks.

Each operation is idempotent and uses bounded memory. This package is pickled by value, so executors do not need
feedgate installed, and it imports nothing from the rest of feedgate.
"""

import sys
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run_as_tasks(
    spark: SparkSession, function: Callable, arguments: Sequence[tuple]
) -> list:
    """Run ``function`` in one task per tuple in ``arguments`` and collect the results, which must be small."""
    if not arguments:
        return []
    return (
        spark.sparkContext.parallelize(arguments, len(arguments))
        .map(lambda args: function(*args))
        .collect()
    )
