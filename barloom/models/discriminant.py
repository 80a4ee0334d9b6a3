"""Fit many three-class models in parallel using linear discriminant analysis (LDA).

Spark ML fits one model per call and scans the data on every iteration. LDA needs only
sufficient statistics: class counts, per-class feature sums and feature cross products.
These come from a single grouped aggregation and are additive across groups.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.statistics import argmax
from barloom.operators.groups import (
    GroupBatch,
    to_dense_array,
    map_groups,
    sum_vectors_by_key,
)
from barloom.operators.relational import select_columns
from barloom.operators.windows import CLASSES

# Regularize the fit by inflating each feature's variance by this fraction, and by more for small samples.
_SHRINKAGE = 0.1
_MIN_VARIANCE = 1e-9
_MODEL_REPLICAS = 64


def compute_moments(
    samples: DataFrame, keys: Sequence[str], width: int, weight: str = "1"
) -> DataFrame:
    """Aggregate the sufficient statistics (``sums``) per key, weighting each sample by ``weight``."""
    weighted_df = select_columns(
        samples, *keys, "label", "inputs", weight=f"double({weight})"
    )
    return sum_vectors_by_key(weighted_df, keys, partial(_cross_products, width))


def fit(summed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit one model per key from ``compute_moments`` output, returning class_counts, intercepts and coefficients."""
    model_schema = "class_counts array<bigint>, intercepts array<double>, coefficients array<array<double>>"
    return map_groups(summed, keys, keys[0], _solve_kernel, keys, model_schema)


def with_predictions(
    samples: DataFrame,
    models_df: DataFrame,
    keys: Sequence[str],
    broadcast_models: int = 20_000,
) -> DataFrame:
    """Join samples to their model and add the ``predicted`` and ``majority`` classes. Ties go to the lowest class.

    The join keys may be heavily skewed, so a small model table is broadcast. Otherwise the join
    is salted, spreading each key's samples across replicas of its model. ``models_df`` is read twice.
    """
    if models_df.count() <= broadcast_models:
        joined_df = samples.join(models_df.hint("broadcast"), list(keys))
    else:
        salted_df = select_columns(
            samples,
            "*",
            copy=f"pmod(hash({', '.join(samples.columns)}), {_MODEL_REPLICAS})",
        )
        joined_df = salted_df.join(
            select_columns(
                models_df, "*", copy=f"explode(sequence(0, {_MODEL_REPLICAS - 1}))"
            ),
            [*keys, "copy"],
        )
    scores_expr = """zip_with(intercepts, coefficients, (intercept, weights) -> aggregate(
        zip_with(inputs, weights, (input, weight) -> input * weight), intercept, (sum, term) -> sum + term))"""
    scored_df = select_columns(
        joined_df, *samples.columns, "class_counts", scores=scores_expr
    )
    return select_columns(
        scored_df, "*", predicted=argmax("scores"), majority=argmax("class_counts")
    )


def _cross_products(width: int, samples: pa.RecordBatch) -> np.ndarray:
    one_hot_labels = samples["label"].to_numpy()[:, None] == CLASSES
    design_matrix = np.hstack(
        [one_hot_labels, to_dense_array(samples["inputs"], width)], dtype=np.float64
    )
    return (
        design_matrix.T @ (design_matrix * samples["weight"].to_numpy()[:, None])
    ).ravel()


def _solve_kernel(summed: GroupBatch) -> Iterator[tuple[np.ndarray, dict]]:
    num_classes, (flat_moments,) = len(CLASSES), summed["sums"]
    moments = flat_moments.reshape(math.isqrt(len(flat_moments)), -1)
    class_counts = moments.diagonal()[:num_classes]
    class_sums = moments[:num_classes, num_classes:]
    cross_products = moments[num_classes:, num_classes:]
    num_samples = class_counts.sum()
    class_means = class_sums / np.maximum(class_counts, 1)[:, None]
    overall_mean = class_sums.sum(axis=0) / num_samples
    within_class_cov = (cross_products - class_means.T @ class_sums) / num_samples
    variances = np.maximum(
        cross_products.diagonal() / num_samples - overall_mean**2, _MIN_VARIANCE
    )
    regularized_cov = within_class_cov + np.diag(
        variances * (_SHRINKAGE + len(within_class_cov) / num_samples)
    )
    coefficients = np.linalg.solve(regularized_cov, (class_means - overall_mean).T).T
    with np.errstate(divide="ignore"):
        intercepts = (
            np.log(class_counts / num_samples)
            - (coefficients * (class_means + overall_mean)).sum(axis=1) / 2
        )
    model = {
        "class_counts": np.rint(class_counts),
        "intercepts": intercepts,
        "coefficients": coefficients,
    }
    yield np.array([0]), {name: values[None] for name, values in model.items()}
