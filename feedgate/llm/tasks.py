"""Helpers for running NumPy and Arrow code on text inside Spark tasks, in size-bounded slices."""

import gc
import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = str(8 << 20)

Columns = dict[str, Any]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices whose sizes sum to at most ``limit``. An oversized row gets its own slice."""
    cumulative_sizes = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def get_byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string, or of each list of 32-bit values."""
    if pa.types.is_list(values.type):
        return 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def sliced_udf(
    func: Callable[..., Any],
    return_type: str,
    *inputs: Column,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``inputs`` as Arrow arrays, in slices of about ``limit`` bytes of the first input.

    ``func`` must return one value per row: an array, or a dict of arrays for a struct type.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_memory()
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in slice_by_size(get_byte_sizes(arrays[0]), limit):
                yield _to_arrow_array(
                    func(*(array[row_slice] for array in arrays)), arrow_type
                )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
    udf = F.arrow_udf(apply, spark_type).asNondeterministic()
    return udf(
        F.struct(*(column.alias(f"input_{i}") for i, column in enumerate(inputs)))
    )


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of about ``limit`` bytes of ``text`` to zero or more output rows."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        for batch in batches:
            for row_slice in slice_by_size(get_byte_sizes(batch["text"]), limit):
                yield pa.RecordBatch.from_struct_array(
                    _to_arrow_array(func(batch[row_slice]), pa.struct(arrow_schema))
                )

    return df.mapInArrow(apply, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Any], factory_arg: Any
) -> Callable[[], Any]:
    """Return a getter that lazily builds ``factory(factory_arg)`` once per Python worker and caches it for the job.

    ``factory_arg`` is broadcast, so its size must be bounded.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": factory_arg})

    def get() -> Any:
        cache = broadcast.value
        if "made" not in cache:
            cache["made"] = factory(cache["recipe"])
        return cache["made"]

    return get


def _release_memory() -> None:
    """Release memory left over from earlier tasks to the OS, since Python workers are reused."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_arrow_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, dict):
        fields = list(arrow_type)
        return pa.StructArray.from_arrays(
            [_to_arrow_array(values[field.name], field.type) for field in fields],
            fields=fields,
        )
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
