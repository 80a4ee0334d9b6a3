"""Shared utilities for this package's NumPy kernels: size-bounded batches, ragged arrays and hashing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import barloom

# Pickle kernels by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(barloom)

# 2 ** 64 divided by the golden ratio: an odd multiplier whose multiples are evenly distributed.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_batches(
    rows: DataFrame, kernel: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply a kernel to each partition. The kernel yields the columns of ``schema`` as arrays or lists."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    _limit_arrow_batch_size(rows.sparkSession)

    def apply_kernel(batches: Batches) -> Batches:
        for columns in kernel(batch for batch in batches if batch.num_rows):
            if len(columns) and len(columns[0]):
                arrays = [
                    _to_arrow_array(column, field.type)
                    for column, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)
                pa.default_memory_pool().release_unused()
        _release_memory()

    return rows.mapInArrow(apply_kernel, spark_schema)


def map_slices(
    rows: DataFrame,
    column: str,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply a kernel to batch slices that contain about ``slice_bytes`` bytes of ``column``."""
    return map_batches(
        rows,
        lambda batches: map(kernel, slice_batches(batches, column, slice_bytes)),
        schema,
    )


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies a kernel to size-bounded slices of a text column and any extra columns."""

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(index) for index in range(len(columns))]
        )
        result = pa.concat_arrays(
            [kernel(*rows.columns) for rows in slice_batches([batch], "0")]
        )
        _release_memory()
        return result

    _limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic, or Spark would duplicate the UDF in downstream filters and run a second worker for it.
    return F.arrow_udf(run, return_type).asNondeterministic()


def slice_batches(batches: Batches, column: str, slice_bytes: int = 1 << 20) -> Batches:
    """Split batches so that no slice exceeds ``slice_bytes`` bytes of ``column`` by more than one row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_offsets(byte_offsets // slice_bytes).tolist()):
            yield batch[start:end]


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their group offsets. The input must be sorted by integer ``keys``."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        pending = [rows[offsets[-1] :]]
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
    for rows in pending:
        yield rows, np.array([0, rows.num_rows])


def share(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class _CloudpickleWrapper:
    def __init__(self, model):
        self.model = model

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.model),)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since both the JVM and the worker hold several copies."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_DEFAULT_BATCH_BYTES))


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )
