"""Build normalized sliding windows of indicators and their forward-return labels."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, FloatType, StructType

from barloom.functions.literals import number
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES, build_history_blocks
from barloom.operators.groups import (
    GroupBatch,
    to_dense_array,
    map_groups,
    to_nested_lists,
)
from barloom.operators.overlaps import compress_windows, decompress_windows
from barloom.operators.relational import with_columns, select_columns
from barloom.session import get_shuffle_partitions
from barloom.sources.schemas import EMA_COLUMNS

# Keeps the z-score of a nearly constant feature finite.
STD_EPSILON = 1e-8
WINDOWS_PER_BATCH = 256
_SHORT_HISTORY_ROWS = 100_000

NEUTRAL, BUY, SELL = CLASSES = (0, 1, 2)

# The scale of a typical relative move within a window; arcsinh compresses much larger ones.
_TYPICAL_MOVE = 1e-3
_SEGMENTS = 4


@dataclass(frozen=True)
class WindowSpec:
    """The shape and normalization of a window.

    The first ``rebased`` features become relative changes from the first feature's value on
    the window's first bar, and the rest are unchanged. If ``rebased`` is 0, each feature is
    standardized within the window.
    """

    features: tuple[str, ...]
    length: int
    rebased: int = 0

    def cut(self, values: np.ndarray, end_rows: np.ndarray) -> np.ndarray:
        """Extract the normalized windows ending at ``end_rows`` from a (bar x feature) matrix."""
        # Keep bars as the outermost axis so that each operation runs over long contiguous memory ranges.
        windows = values.take(np.arange(1 - self.length, 1)[:, None] + end_rows, axis=0)
        if self.rebased:
            base = windows[0, :, :1].copy()
            windows[..., : self.rebased] = (windows[..., : self.rebased] - base) / base
        else:
            # Subtract the first bar so that a constant feature is exactly 0.
            windows -= windows[0].copy()
            windows -= windows.mean(axis=0)
            std = np.sqrt(np.einsum("bwf,bwf->wf", windows, windows) / self.length)
            windows /= std + STD_EPSILON
        return windows.astype(np.float32).swapaxes(0, 1)

    def pool(self, windows: np.ndarray) -> np.ndarray:
        """Pool windows into model inputs: each feature's last value and the differences between segment means.

        The segments are the last bar, the bar before it, the rest of the last quarter and
        the first three quarters. Recent bars keep their detail while all bars contribute.
        """
        starts = np.maximum(
            [
                0,
                self.length - 2 - max(self.length // 4, 1),
                self.length - 2,
                self.length - 1,
            ],
            0,
        )
        sizes = np.maximum(np.diff(starts, append=self.length), 1)
        segments = (
            windows[:, start : start + size] for start, size in zip(starts, sizes)
        )
        means = np.stack(
            [segment.mean(axis=1, dtype=np.float64) for segment in segments], axis=1
        )
        pooled = np.concatenate([np.diff(means, axis=1), means[:, -1:]], axis=1)
        pooled[..., : self.rebased] = np.arcsinh(
            pooled[..., : self.rebased] / _TYPICAL_MOVE
        )
        return pooled.reshape(len(windows), self.pooled_width).astype(np.float32)

    @property
    def pooled_width(self) -> int:
        return _SEGMENTS * len(self.features)

    def matrix(self, pack: GroupBatch) -> np.ndarray:
        return np.column_stack([pack[feature] for feature in self.features])


@dataclass(frozen=True)
class LabelSpec:
    """Labels a bar buy if its ``horizon``-bar forward return exceeds the SQL ``threshold``, sell if below its negative."""

    horizon: int
    threshold: str

    @classmethod
    def volatility_scaled(cls, horizon: int, atr_multiple: float) -> "LabelSpec":
        return cls(horizon, f"{number(atr_multiple)} * atr_rel")

    @property
    def forward_return(self) -> str:
        """The forward return as a SQL expression over ``HISTORY_SERIES.blocks``; null on a symbol's last bars."""
        return f"(lead(close_price, {self.horizon}) {HISTORY_SERIES.over()} - close_price) / close_price"

    def label(self, forward_return: str) -> str:
        return f"""tinyint(CASE WHEN {forward_return} > {self.threshold} THEN {BUY}
                                WHEN {forward_return} < -({self.threshold}) THEN {SELL} ELSE {NEUTRAL} END)"""


@dataclass(frozen=True)
class SampleSpec:
    """Defines a training sample: a bar's label and the window that ends just before that bar."""

    window: WindowSpec
    target: LabelSpec


FIXED_LABEL = LabelSpec(15, number(0.001))
ATR_LABEL = LabelSpec.volatility_scaled(15, 1.5)
FAST_LABEL = LabelSpec.volatility_scaled(3, 2.274)

ZSCORE_FEATURES = (
    *EMA_COLUMNS,
    "di_plus",
    "di_minus",
    "adx_val",
    "rsi_val",
    "macd_val",
    "atr_rel",
)

FAN_SAMPLES = SampleSpec(
    WindowSpec(EMA_COLUMNS, 30, rebased=len(EMA_COLUMNS)), FIXED_LABEL
)
MIXED_SAMPLES = SampleSpec(
    WindowSpec((*EMA_COLUMNS, "rsi_val", "atr_rel"), 60, rebased=len(EMA_COLUMNS)),
    ATR_LABEL,
)
ZSCORE_SAMPLES = SampleSpec(WindowSpec(ZSCORE_FEATURES, 45), FAST_LABEL)


def label_to_vote(label: str) -> str:
    """Return a SQL expression that maps a class label to a vote."""
    return f"CASE {label} WHEN {BUY} THEN 1 WHEN {SELL} THEN -1 ELSE 0 END"


def is_long_history(history: DataFrame) -> bool:
    """Return whether the history needs ``spread``. Spark sizes tasks by input bars, but their windows are much larger."""
    return history.count() > _SHORT_HISTORY_ROWS


def build_labelled_blocks(
    history: DataFrame, specs: Sequence[SampleSpec], spread: bool = False
) -> DataFrame:
    """Build blocks of history bars with a ``labels`` array: one entry per spec, null if the bar yields no sample.

    A sample requires a full window without nulls, a nonzero base if rebased, and a bar at its horizon.
    All specs must use the same features. ``spread`` repartitions explicitly to prevent partition coalescing.
    """
    features = specs[0].window.features
    blocks = build_history_blocks(
        history,
        *("atr_rel", *features),
        before=max(spec.window.length for spec in specs),
        after=max(spec.target.horizon for spec in specs),
    )
    if spread:
        blocks = blocks.repartition(
            get_shuffle_partitions(history.sparkSession), *HISTORY_SERIES.block_keys
        )
    has_nulls = " OR ".join(f"{feature} IS NULL" for feature in features)
    helper_exprs = {
        "_last_gap": f"coalesce(max(IF({has_nulls}, position, NULL)) {HISTORY_SERIES.over(last=-1)}, -1)"
    }
    labels = []
    for spec in specs:
        length = spec.window.length
        forward_return = f"_return_{spec.target.horizon}"
        helper_exprs[forward_return] = spec.target.forward_return
        is_sample = f"is_own AND position - {length} > _last_gap AND {forward_return} IS NOT NULL"
        if spec.window.rebased:
            helper_exprs[f"_base_{length}"] = (
                f"lag({features[0]}, {length}) {HISTORY_SERIES.over()}"
            )
            is_sample += f" AND _base_{length} != 0"
        labels.append(f"IF({is_sample}, {spec.target.label(forward_return)}, NULL)")
    return select_columns(
        select_columns(blocks, "*", **helper_exprs),
        *blocks.columns,
        labels=f"array({', '.join(labels)})",
    )


def training_samples(
    history: DataFrame,
    spec: SampleSpec,
    pooled: bool = False,
    spread: bool = False,
    compressed: bool = False,
    **columns: str,
) -> DataFrame:
    """Return each sample's symbol, bar_ts, label and window, plus any SQL ``columns`` evaluated over its block."""
    blocks = with_columns(
        build_labelled_blocks(history, [spec], spread), label="labels[0]", **columns
    )
    passthrough_columns = (*BAR_KEY, "label", *columns)
    return extract_windows(
        blocks,
        HISTORY_SERIES.block_keys,
        spec.window,
        "label IS NOT NULL",
        passthrough_columns,
        back=1,
        pooled=pooled,
        compressed=compressed,
    )


def build_live_windows(
    history: DataFrame, spec: WindowSpec, pooled: bool = False
) -> DataFrame:
    """Return the full window ending at each bar, with nulls filled with 0 as in live inference."""
    blocks = build_history_blocks(history, *spec.features, before=spec.length - 1)
    predicate = f"is_own AND position >= {spec.length - 1}"
    return extract_windows(
        blocks, HISTORY_SERIES.block_keys, spec, predicate, BAR_KEY, pooled=pooled
    )


def extract_windows(
    blocks: DataFrame,
    block_keys: Sequence[str],
    spec: WindowSpec,
    predicate: str,
    passthrough_columns: Sequence[str],
    back: int = 0,
    pooled: bool = False,
    compressed: bool = False,
) -> DataFrame:
    """Extract the window ``x`` (or its pooled ``inputs``) ending ``back`` rows before each row matching ``predicate``.

    Windows are built after the shuffle, so each bar is shuffled once rather than once per window.
    If ``compressed``, each row holds up to ``WINDOWS_PER_BATCH`` losslessly compressed windows in ``x``, and
    ``passthrough_columns`` other than the block keys become arrays. ``decompress_samples`` reverses this.
    """
    if pooled and compressed:
        raise ValueError(
            "Only whole windows can be compressed, not their pooled inputs"
        )
    features = {feature: f"coalesce({feature}, 0D)" for feature in spec.features}
    input_df = select_columns(
        blocks,
        *dict.fromkeys([*block_keys, "position", *passthrough_columns]),
        is_wanted=predicate,
        **features,
    )
    if compressed:
        key_columns = [name for name in passthrough_columns if name in block_keys]
        array_columns = [name for name in passthrough_columns if name not in block_keys]
        added_schema = ", ".join(
            [
                *(
                    f"{name} array<{dtype}>"
                    for name, dtype in input_df.select(array_columns).dtypes
                ),
                "x binary",
            ]
        )
        return map_groups(
            input_df,
            block_keys,
            "position",
            partial(_compressed_window_kernel, spec, back, array_columns),
            key_columns,
            added_schema,
        )
    added_schema = "inputs array<float>" if pooled else "x array<array<float>>"
    return map_groups(
        input_df,
        block_keys,
        "position",
        partial(_window_kernel, spec, back, pooled),
        passthrough_columns,
        added_schema,
    )


def decompress_samples(samples: DataFrame) -> DataFrame:
    """Expand compressed samples to one row per window ``x``. Uncompressed samples are returned unchanged."""
    if not isinstance(samples.schema["x"].dataType, BinaryType):
        return samples
    element_types = {
        field.name: field.dataType.elementType
        for field in samples.schema
        if isinstance(field.dataType, ArrayType)
    }
    output_types = element_types | {"x": ArrayType(ArrayType(FloatType()))}
    schema = StructType()
    for field in samples.schema:
        schema.add(field.name, output_types.get(field.name, field.dataType))

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                columns = {name: batch[name][row].values for name in element_types}
                columns["x"] = to_nested_lists(
                    decompress_windows(batch["x"][row].as_py())
                )
                for name in batch.schema.names - columns.keys():
                    columns[name] = pa.repeat(batch[name][row], len(columns["x"]))
                yield pa.record_batch(columns).select(batch.schema.names)

    return samples.mapInArrow(decompress_batches, schema)


def with_pooled_inputs(samples: DataFrame, spec: WindowSpec) -> DataFrame:
    """Replace stored windows ``x`` with their pooled ``inputs``."""
    passthrough_columns = [name for name in samples.columns if name != "x"]

    def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = spec.pool(
                to_dense_array(batch["x"], spec.length, len(spec.features))
            )
            yield batch.select(passthrough_columns).append_column(
                "inputs", to_nested_lists(inputs)
            )

    # With a scalar UDF, Spark would buffer a copy of every window until its result is returned.
    schema = StructType([samples.schema[name] for name in passthrough_columns]).add(
        "inputs", ArrayType(FloatType())
    )
    return samples.mapInArrow(pool_batches, schema)


def compute_rolling_z_scores(
    bars: DataFrame,
    passthrough_columns: Sequence[str],
    length: int,
    scores: Mapping[str, str],
) -> DataFrame:
    """Return ``passthrough_columns`` and rolling z-scores of history bars; ``scores`` maps output to input columns.

    Nulls within a window are ignored; a score is null until a symbol has ``length`` bars. Spark's
    sliding window frames would recompute the aggregate for every row, which is many times slower.
    """
    blocks = HISTORY_SERIES.blocks(bars, before=length - 1)
    input_df = blocks.selectExpr(
        *passthrough_columns, "block", "position", "is_own", *scores.values()
    )
    added_schema = ", ".join(f"{name} double" for name in scores)
    return map_groups(
        input_df,
        HISTORY_SERIES.block_keys,
        "position",
        partial(_z_score_kernel, length, scores),
        passthrough_columns,
        added_schema,
    )


def _z_score_kernel(
    length: int, scores: Mapping[str, str], pack: GroupBatch
) -> Iterator[tuple[np.ndarray, dict]]:
    output_rows = np.flatnonzero(pack["is_own"])
    results = {}
    for name, column in scores.items():
        values = np.append(np.full(length - 1, np.nan), pack[column])
        # Subtract the current value so that a constant window is exactly 0.
        deltas = (
            sliding_window_view(values, length)[output_rows]
            - pack[column][output_rows, None]
        )
        is_valid = ~np.isnan(deltas)
        with np.errstate(invalid="ignore"):
            mean = deltas.sum(axis=1, where=is_valid) / is_valid.sum(axis=1)
            std = np.sqrt(
                ((deltas - mean[:, None]) ** 2).sum(axis=1, where=is_valid)
                / is_valid.sum(axis=1)
            )
        results[name] = np.where(
            pack["position"][output_rows] >= length - 1,
            (0 - mean) / (std + STD_EPSILON),
            np.nan,
        )
    yield output_rows, results


def _window_kernel(
    spec: WindowSpec, back: int, pooled: bool, pack: GroupBatch
) -> Iterator[tuple[np.ndarray, dict]]:
    values = spec.matrix(pack)
    output_rows = np.flatnonzero(pack["is_wanted"])
    chunks = [
        output_rows[start : start + WINDOWS_PER_BATCH]
        for start in range(0, len(output_rows), WINDOWS_PER_BATCH)
    ]
    if not pooled:
        yield from ((rows, {"x": spec.cut(values, rows - back)}) for rows in chunks)
    elif chunks:
        yield output_rows, {
            "inputs": np.concatenate(
                [spec.pool(spec.cut(values, rows - back)) for rows in chunks]
            )
        }


def _compressed_window_kernel(
    spec: WindowSpec, back: int, listed: Sequence[str], pack: GroupBatch
) -> Iterator[tuple[np.ndarray, dict]]:
    for rows, window_columns in _window_kernel(spec, back, False, pack):
        list_arrays = {
            name: pa.ListArray.from_arrays([0, len(rows)], pack.rows[name].take(rows))
            for name in listed
        }
        yield rows[:1], list_arrays | {
            "x": pa.array([compress_windows(window_columns["x"])])
        }
