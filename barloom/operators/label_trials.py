"""Draw samples for multiple window and label configurations from one set of labelled blocks."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.operators.bars import HISTORY_SERIES
from barloom.operators.groups import GroupBatch, map_groups
from barloom.operators.relational import select_columns, union_by_name, aggregate_by
from barloom.operators.sampling import sample_with_replacement
from barloom.operators.windows import CLASSES, WINDOWS_PER_BATCH, SampleSpec
from barloom.session import materialize

DRAWS = 150_000
# The first draws form the training set; the rest form the validation set.
TRAINING_DRAWS = 135_000
LABEL_COUNTS = ("n_neutral", "n_buy", "n_sell")


def count_labels_per_block(blocks: DataFrame, trial_ids: Sequence[int]) -> DataFrame:
    """Count samples per trial and block of ``build_labelled_blocks``, in total (``members``) and by label."""
    labels = blocks.filter("is_own").selectExpr(
        *HISTORY_SERIES.block_keys, "posexplode(labels) AS (trial_index, label)"
    )
    count_exprs = {
        name: f"count_if(label = {label})" for name, label in zip(LABEL_COUNTS, CLASSES)
    }
    label_counts = aggregate_by(
        labels,
        ["trial_index", *HISTORY_SERIES.block_keys],
        members="count(label)",
        **count_exprs,
    )
    return select_columns(
        label_counts,
        "*",
        trial_id=f"bigint(array({', '.join(map(str, trial_ids))})[trial_index])",
    )


def draw_trial_samples(
    blocks: DataFrame,
    label_counts: DataFrame,
    specs: Mapping[int, SampleSpec],
    seed: int,
) -> DataFrame:
    """Return the distinct samples drawn for each trial, with their training and validation draw counts.

    Only sampled blocks are read, and only sampled windows are built.
    """
    draws = aggregate_by(
        sample_with_replacement(
            label_counts, "trial_id", HISTORY_SERIES.block_keys, DRAWS, seed
        ),
        ["trial_id", *HISTORY_SERIES.block_keys, "rank"],
        training_draws=f"count_if(draw_no <= {TRAINING_DRAWS})",
        validation_draws=f"count_if(draw_no > {TRAINING_DRAWS})",
    )
    draws = materialize(draws)
    bars = blocks.join(
        draws.select(*HISTORY_SERIES.block_keys).distinct(),
        HISTORY_SERIES.block_keys,
        "semi",
    )
    return map_groups(
        union_by_name(draws, bars),
        HISTORY_SERIES.block_keys,
        "position",
        partial(_sample_window_kernel, specs),
        ("trial_id", "training_draws", "validation_draws"),
        "label tinyint, inputs array<float>",
    )


def _sample_window_kernel(
    specs: Mapping[int, SampleSpec], pack: GroupBatch
) -> Iterator[tuple[np.ndarray, dict]]:
    """Build the sampled windows for one block. Draw rows have a null position, so they sort before the bars."""
    features = next(iter(specs.values())).window.matrix(pack)
    for trial_index, (trial_id, spec) in enumerate(specs.items()):
        labels = pc.list_element(pack.rows["labels"], trial_index)
        labelled_indices = (
            pc.indices_nonzero(labels.is_valid()).to_numpy().astype(np.int64)
        )
        draw_indices = pc.indices_nonzero(
            pc.equal(pack.rows["trial_id"], trial_id)
        ).to_numpy()
        for start in range(0, len(draw_indices), WINDOWS_PER_BATCH):
            batch_indices = draw_indices[start : start + WINDOWS_PER_BATCH]
            bar_indices = labelled_indices[
                pack.rows["rank"].take(batch_indices).to_numpy()
            ]
            yield batch_indices, {
                "label": labels.take(bar_indices),
                "inputs": spec.window.pool(spec.window.cut(features, bar_indices - 1)),
            }
