"""Labels, feature windows and training sets built from historical bars.

Label 1 is a rise beyond the threshold, 2 a fall beyond it and 0 anything else. A training
window ends on the bar before the labelled one; a live window includes the current bar.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES, get_history_bars
from barloom.operators.label_trials import DRAWS, TRAINING_DRAWS
from barloom.operators.relational import select_columns, aggregate_by
from barloom.operators.sampling import sample_with_replacement
from barloom.operators.windows import (
    ATR_LABEL,
    FAN_SAMPLES,
    FAST_LABEL,
    FIXED_LABEL,
    MIXED_SAMPLES,
    ZSCORE_SAMPLES,
    SampleSpec,
    decompress_samples,
    is_long_history,
    build_labelled_blocks,
    build_live_windows,
    training_samples,
)
from barloom.session import materialize
from barloom.sinks.output import Output
from barloom.sources.tables import read_table

TRAINING_SET = "training_set"

# Windows are already compressed and never used for page skipping. Row groups are small because readers may buffer a whole one.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.column.statistics.enabled#x": False,
    "parquet.size.statistics.enabled": False,
    "parquet.block.size": 8 * 2**20,
}


@job
def forward_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute 3-bar and 15-bar forward returns with the fixed, volatility-scaled and fast labels.

    These are the targets of the fan, mixed and z-score training sets, respectively.
    """
    bars = get_history_bars(read_table(spark, tables_dir, "market_history"), "atr_rel")
    blocks = HISTORY_SERIES.blocks(bars, after=ATR_LABEL.horizon)
    returns = select_columns(
        blocks,
        "*",
        return_3=FAST_LABEL.forward_return,
        return_15=ATR_LABEL.forward_return,
    )
    return select_columns(
        returns.filter("is_own"),
        *BAR_KEY,
        "return_3",
        "return_15",
        label_fixed=FIXED_LABEL.label("return_15"),
        label_atr=ATR_LABEL.label("return_15"),
        label_fast=FAST_LABEL.label("return_3"),
    )


@job
def live_window_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every standardized 45-bar window of twelve indicators, as used for live inference."""
    return build_live_windows(
        read_table(spark, tables_dir, "market_history"), ZSCORE_SAMPLES.window
    )


@job
def fan_training_set(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``training_set``: 30-bar windows of the EMA fan, labelled by a 0.1% move 15 bars ahead."""
    return _save_training_set(spark, tables_dir, output_dir, FAN_SAMPLES)


@job
def mixed_training_set(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``training_set``: 60-bar windows of EMA fan, RSI and volatility, labelled by a 1.5 ATR move 15 bars ahead."""
    return _save_training_set(spark, tables_dir, output_dir, MIXED_SAMPLES)


@job
def zscore_training_set(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``training_set``: standardized 45-bar windows of twelve indicators, labelled three bars ahead."""
    return _save_training_set(spark, tables_dir, output_dir, ZSCORE_SAMPLES)


@job
def window_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Draw exactly 150,000 samples from the z-score training set, uniformly and with replacement.

    The last 10% form the validation set. Results are deterministic for a seed, regardless of input order or partitioning.
    """
    blocks = build_labelled_blocks(
        read_table(spark, tables_dir, "market_history"), [ZSCORE_SAMPLES]
    )
    samples = select_columns(
        blocks, *BAR_KEY, "block", "position", label="labels[0]"
    ).filter("label IS NOT NULL")
    samples = materialize(
        select_columns(
            samples,
            *BAR_KEY,
            "block",
            "label",
            rank=f"row_number() {HISTORY_SERIES.over()} - 1",
        )
    )
    block_counts = select_columns(
        aggregate_by(samples, HISTORY_SERIES.block_keys, members="count(*)"),
        "*",
        trial_id="0L",
    )
    # Safe to broadcast, since there are at most DRAWS rows.
    draws = sample_with_replacement(
        block_counts, "trial_id", HISTORY_SERIES.block_keys, DRAWS, seed
    ).hint("broadcast")
    selected_samples = samples.join(draws, [*HISTORY_SERIES.block_keys, "rank"])
    return select_columns(
        selected_samples,
        "draw_no",
        *BAR_KEY,
        "label",
        is_validation=f"draw_no > {TRAINING_DRAWS}",
    )


def load_training_set(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the latest ``training_set`` in ``output_dir``, with columns symbol, bar_ts, x and label."""
    return decompress_samples(Output(spark, output_dir).load(TRAINING_SET))


def _save_training_set(
    spark: SparkSession, tables_dir: str, output_dir: str | None, spec: SampleSpec
) -> DataFrame:
    history = read_table(spark, tables_dir, "market_history")
    compressed_samples = training_samples(
        history, spec, spread=is_long_history(history), compressed=True
    )
    saved_samples = Output(spark, output_dir).save(
        TRAINING_SET,
        compressed_samples.selectExpr(*BAR_KEY, "x", "label"),
        **_PARQUET_OPTIONS,
    )
    return decompress_samples(saved_samples)
