"""Apply small Python kernels to sorted groups of rows using Arrow.

Spark handles the shuffle and sort, so kernels always receive rows in order.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StructType

import barloom
from barloom.operators.relational import select_columns
from barloom.session import get_shuffle_partitions

# Pickle kernels by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(barloom)

FOLD_STATE = "fold_state"
FOLD_ENTRY = "fold_entry"

_MAX_LANES = 256
# Stop adding groups to a batch at this row count, because kernels hold several copies of each row in memory.
BATCH_ROWS = 50_000


@dataclass(frozen=True)
class GroupBatch:
    """One or more complete groups stored contiguously. Indexing by column name returns a NumPy array."""

    rows: pa.RecordBatch
    starts: np.ndarray
    """The index of each group's first row."""

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy(zero_copy_only=False)

    def __len__(self) -> int:
        return self.rows.num_rows


Kernel = Callable[[GroupBatch], Iterable[tuple[np.ndarray, dict]]]
Statistic = Callable[[pa.RecordBatch], np.ndarray]


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    kernel: Kernel,
    keep: Sequence[str],
    result_ddl: str,
    groups_per_batch: int = 1,
) -> DataFrame:
    """Apply a vectorized kernel to complete groups, which must be of bounded size.

    The kernel yields pairs of row indices and new columns, declared in ``result_ddl``. Each index
    produces an output row with the ``keep`` columns of that input row. NaN is converted to null.
    """
    # Kernels are expensive relative to their input size, so fix the partition count to prevent coalescing.
    sorted_df = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys
    ).sortWithinPartitions(*keys, F.expr(order))
    return _map_group_batches(
        sorted_df, keys, lambda: kernel, keep, result_ddl, groups_per_batch
    )


def map_groups_stateful(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    kernel_factory: Callable[[], Kernel],
    keep: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Like ``map_groups``, but stream groups of any size through a stateful kernel.

    Each task calls ``kernel_factory()`` once and processes all of its groups together, ordered by
    ``time_column``. A batch's ``starts`` therefore mark the first row of each time value, not of each key.
    """
    return _map_group_batches(
        rows.repartition(*keys).sortWithinPartitions(time_column),
        [time_column],
        kernel_factory,
        keep,
        result_ddl,
        BATCH_ROWS,
    )


def fold_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    state_factory: Callable,
    inputs: Sequence[str],
    result_ddl: str,
    settings: tuple = (),
    vectorized: bool = False,
) -> DataFrame:
    """Run a state machine over each group's rows in order, using constant memory.

    ``state_factory()`` creates a group's state. Its ``step`` method takes ``settings`` followed by a row's
    values for the SQL expressions in ``inputs``, and returns the columns declared in ``result_ddl``. Null
    doubles are passed as NaN. A ``vectorized`` step takes and returns arrays of consecutive rows.

    A ``fold_state`` column makes the fold resumable: a group's first row may hold a saved state
    instead of inputs, and the state's attributes are serialized to its last row as JSON.
    A first row that has its own inputs may supply the initial state in ``fold_entry``.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    is_resumable = FOLD_STATE in rows.columns
    has_entry_state = FOLD_ENTRY in rows.columns
    passthrough_columns = [
        name for name in rows.columns if name not in (FOLD_STATE, FOLD_ENTRY)
    ]
    input_columns = [f"_input_{index}" for index in range(len(inputs))]
    output_schema = StructType(
        [rows.schema[name] for name in passthrough_columns] + result_schema.fields
    )
    if is_resumable:
        output_schema.add(FOLD_STATE, "string")
    output_columns = output_schema.names

    def advance_state(state, input_arrays: list[np.ndarray]) -> list[pa.Array]:
        step = partial(state.step, *settings)
        results = (
            step(*input_arrays)
            if vectorized
            else zip(*map(step, *(column.tolist() for column in input_arrays)))
        )
        return [
            pa.array(column, arrow_type, from_pandas=True)
            for column, arrow_type in zip(results, arrow_types)
        ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = None
        for batch, is_group_start in _with_group_starts(batches, keys):
            input_arrays = [
                batch[name].to_numpy(zero_copy_only=False) for name in input_columns
            ]
            results, saved_states = [], [None] * batch.num_rows
            for start, end in _iter_group_ranges(is_group_start):
                if is_group_start[start]:
                    state = state_factory()
                if has_entry_state and batch[FOLD_ENTRY][start].is_valid:
                    vars(state).update(json.loads(batch[FOLD_ENTRY][start].as_py()))
                if is_resumable and batch[FOLD_STATE][start].is_valid:
                    vars(state).update(json.loads(batch[FOLD_STATE][start].as_py()))
                    results.append(
                        [pa.nulls(1, arrow_type) for arrow_type in arrow_types]
                    )
                    start += 1
                if start < end:
                    results.append(
                        advance_state(
                            state, [column[start:end] for column in input_arrays]
                        )
                    )
                if is_resumable:
                    saved_states[end - 1] = json.dumps(vars(state))
            result_arrays = [pa.concat_arrays(parts) for parts in zip(*results)]
            if is_resumable:
                result_arrays.append(pa.array(saved_states, pa.string()))
            yield pa.record_batch(
                [batch[name] for name in passthrough_columns] + result_arrays,
                names=output_columns,
            )

    # Partition by hash: Spark optimizes away a repartition on an upstream join's keys, but may still broadcast that join.
    sorted_df = rows.repartition(F.hash(*keys)).sortWithinPartitions(
        *keys, F.expr(order)
    )
    return select_columns(
        sorted_df, "*", **dict(zip(input_columns, inputs))
    ).mapInArrow(process_partition, output_schema)


def fold_groups_vectorized(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    state_factory: Callable,
    inputs: Sequence[str],
    result_ddl: str,
    settings: tuple = (),
    keep: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``fold_rows``, but for many short groups: each is a vector *lane*, and one NumPy step advances all lanes.

    ``state_factory(num_lanes)`` returns a state with one array per attribute. Its ``step`` takes and returns
    one array per column, and must reassign attributes rather than mutate them in place. Only doubles may be null.
    A task holds at most ``BATCH_ROWS`` rows plus one lane in memory, regardless of input size. If ``keep`` is
    set, only the keys and those columns pass through Python to the output. If the input is already
    partitioned by a subset of the keys, pass that subset as ``partition_by`` to avoid another shuffle.
    """
    result_schema = StructType.fromDDL(result_ddl)
    is_resumable = FOLD_STATE in rows.columns
    passthrough_columns = [
        name
        for name in rows.columns
        if name != FOLD_STATE and (keep is None or name in (*keys, *keep))
    ]
    input_columns = [f"_input_{index}" for index in range(len(inputs))]
    output_schema = StructType(
        [rows.schema[name] for name in passthrough_columns] + result_schema.fields
    )
    if is_resumable:
        output_schema.add(FOLD_STATE, "string")
    output_columns = output_schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _iter_group_batches(batches, keys, _MAX_LANES):
            state, starts, ends = (
                state_factory(len(batch.starts)),
                batch.starts.copy(),
                np.append(batch.starts[1:], len(batch)),
            )
            for lane, state_json in enumerate(
                batch.rows[FOLD_STATE].take(starts).to_pylist() if is_resumable else ()
            ):
                for name, value in json.loads(state_json or "{}").items():
                    getattr(state, name)[lane] = value or 0
                starts[lane] += state_json is not None
            processed_indices, results = _advance_lanes(
                state,
                settings,
                [batch[name] for name in input_columns],
                starts,
                ends - starts,
            )
            result_indices = np.full(len(batch), -1)
            result_indices[processed_indices] = np.arange(len(processed_indices))
            result_indices = pa.array(result_indices, mask=result_indices < 0)
            results = results or [np.zeros(0)] * len(arrow_types)
            result_arrays = [
                _as_arrow(column, arrow_type).take(result_indices)
                for column, arrow_type in zip(results, arrow_types)
            ]
            if is_resumable:
                state_json = np.full(len(batch), None)
                lane_states = zip(*(values.tolist() for values in vars(state).values()))
                state_json[ends - 1] = [
                    json.dumps(dict(zip(vars(state), lane))) for lane in lane_states
                ]
                result_arrays.append(pa.array(state_json, pa.string()))
            yield pa.record_batch(
                [batch.rows[name] for name in passthrough_columns] + result_arrays,
                names=output_columns,
            )

    sorted_df = rows.repartition(*(partition_by or keys)).sortWithinPartitions(
        *keys, F.expr(order)
    )
    selected_columns = (
        [*passthrough_columns, FOLD_STATE] if is_resumable else passthrough_columns
    )
    return select_columns(
        sorted_df, *selected_columns, **dict(zip(input_columns, inputs))
    ).mapInArrow(process_partition, output_schema)


def sum_vectors_by_key(
    rows: DataFrame, keys: Sequence[str], statistic: Statistic | None = None
) -> DataFrame:
    """Sum vectors element-wise over groups of any size, returning one ``sums`` array per key.

    Vectors are computed by applying ``statistic`` to batches of rows or, by default, read from the ``sums`` column.
    A ``statistic`` is aggregated within each partition first, so only partial sums are shuffled.
    """
    partial_sums = (
        rows
        if statistic is None
        else _sum_within_partitions(rows, list(keys), statistic)
    )
    return _sum_within_partitions(
        partial_sums.repartition(*keys), list(keys), _merge_partial_sums
    )


def to_nested_lists(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array of shape (rows, a, b, ...) to an Arrow array with one nested list per row."""
    list_array = pa.array(values.reshape(-1))
    for width in reversed(values.shape[1:]):
        list_array = pa.ListArray.from_arrays(
            np.arange(0, len(list_array) + 1, width, dtype=np.int32), list_array
        )
    return list_array


def to_dense_array(list_array: pa.Array, *shape: int) -> np.ndarray:
    """Convert uniformly shaped nested Arrow lists to a NumPy array of shape (rows, *shape)."""
    return (
        pc.list_flatten(list_array, recursive=True)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), *shape)
    )


def _map_group_batches(
    sorted_df: DataFrame,
    keys: Sequence[str],
    kernel_factory: Callable,
    keep: Sequence[str],
    result_ddl: str,
    groups_per_batch: int,
) -> DataFrame:
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in result_schema}
    keep = list(keep)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        kernel = kernel_factory()
        for batch in _iter_group_batches(batches, keys, groups_per_batch):
            for indices, columns in kernel(batch):
                if len(indices):
                    passthrough_arrays = [
                        batch.rows[name].take(indices) for name in keep
                    ]
                    result_arrays = [
                        _as_arrow(columns[name], arrow_type)
                        for name, arrow_type in arrow_types.items()
                    ]
                    yield pa.record_batch(
                        passthrough_arrays + result_arrays,
                        names=keep + list(arrow_types),
                    )

    return sorted_df.mapInArrow(
        process_partition,
        StructType([sorted_df.schema[name] for name in keep] + result_schema.fields),
    )


def _advance_lanes(
    state, settings: tuple, inputs: list, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list]:
    """Run every lane to completion and return the row indices and result columns, both in processing order."""
    final_state = dict(vars(state))
    active_lanes = np.arange(len(starts))
    processed_indices = [starts[:0]]
    results = []
    for start_offset, end_offset in pairwise(np.union1d(lengths, [0])):
        is_active = lengths[active_lanes] > start_offset
        active_lanes = active_lanes[is_active]
        vars(state).update(
            {name: values[is_active] for name, values in vars(state).items()}
        )
        row_indices = np.add.outer(
            np.arange(start_offset, end_offset), starts[active_lanes]
        )
        results.extend(
            map(
                partial(state.step, *settings),
                *(column[row_indices] for column in inputs),
            )
        )
        processed_indices.append(row_indices.ravel())
        for name, values in vars(state).items():
            final_state[name][active_lanes] = values
    vars(state).update(final_state)
    return np.concatenate(processed_indices), [
        np.concatenate(column) for column in zip(*results)
    ]


def _sum_within_partitions(
    rows: DataFrame, keys: list[str], statistic: Statistic
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, sums = None, None
        for batch, is_group_start in _with_group_starts(batches, keys):
            for start, end in _iter_group_ranges(is_group_start):
                if is_group_start[start]:
                    if current_key is not None:
                        yield current_key.append_column(
                            "sums", to_nested_lists(sums[None])
                        )
                    current_key = batch.select(keys).take([start])
                    sums = 0.0
                sums = sums + statistic(batch[start:end])
        if current_key is not None:
            yield current_key.append_column("sums", to_nested_lists(sums[None]))

    output_schema = StructType([rows.schema[key] for key in keys]).add(
        "sums", ArrayType(DoubleType())
    )
    return rows.sortWithinPartitions(*keys).mapInArrow(process_partition, output_schema)


def _merge_partial_sums(rows: pa.RecordBatch) -> np.ndarray:
    return to_dense_array(rows["sums"], -1).sum(axis=0)


def _as_arrow(values: np.ndarray | pa.Array, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray):
        values = (
            to_nested_lists(values)
            if values.ndim > 1
            else pa.array(values, from_pandas=True)
        )
    return values.cast(arrow_type, safe=False)


def _with_group_starts(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with a boolean mask marking the first row of each group."""
    last_key = None
    for batch in batches:
        if batch.num_rows:
            is_group_start = np.zeros(batch.num_rows, dtype=bool)
            is_group_start[0] = last_key != [batch[key][0] for key in keys]
            for key in keys:
                is_group_start[1:] |= pc.not_equal(
                    batch[key][1:], batch[key][:-1]
                ).to_numpy(zero_copy_only=False)
            last_key = [batch[key][-1] for key in keys]
            yield batch, is_group_start


def _iter_group_ranges(is_group_start: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split a batch into (start, end) index ranges at group boundaries."""
    return pairwise(
        [0, *(np.flatnonzero(is_group_start[1:]) + 1).tolist(), len(is_group_start)]
    )


def _iter_group_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], groups_per_batch: int
) -> Iterator[GroupBatch]:
    slices, starts, num_rows = [], [], 0
    for batch, is_group_start in _with_group_starts(batches, keys):
        for start, end in _iter_group_ranges(is_group_start):
            if is_group_start[start]:
                if len(starts) == groups_per_batch or num_rows >= BATCH_ROWS:
                    yield GroupBatch(pa.concat_batches(slices), np.array(starts))
                    slices, starts, num_rows = [], [], 0
                starts.append(num_rows)
            slices.append(batch[start:end])
            num_rows += end - start
    if slices:
        yield GroupBatch(pa.concat_batches(slices), np.array(starts))
