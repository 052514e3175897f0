"""Utilities for processing Arrow text batches in slices to bound per-task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``target_size`` bytes (for strings) or elements (for lists).

    Individual values are never split. Structs are sized by their first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // target_size, prepend=-1)).tolist()
    yield from map(slice, starts, [*starts[1:], len(values)])
    release_memory()


def release_memory() -> None:
    """Release unused Arrow pool memory so idle workers do not hold it through later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_slices(
    func: Callable[[pa.Array], Sequence], column: Column, schema: str
) -> Column:
    """Apply ``func`` to slices of a column. It must return one array per field of ``schema``."""
    _set_default_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                results = zip(func(batch[row_slice]), fields, strict=True)
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def map_batches(
    func: Callable[[Batches], Batches], df: DataFrame, schema: str
) -> DataFrame:
    """Map each partition's Arrow batches to any number of output batches matching ``schema``."""
    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of non-null texts and their ``len(texts) + 1`` boundary offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices unless the session already configures a batch size.

    Batches are copied off-heap in both the JVM and Python, so with whole documents as rows Spark's
    default size can exceed an executor's memory overhead. The batch size does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * SLICE_BYTES)
