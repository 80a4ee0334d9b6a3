"""Principal component analysis (PCA) of standardized features, with reconstruction error scoring."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.literals import number
from barloom.models.classifier import MODEL_SUBDIR
from barloom.operators.relational import select_columns
from barloom.sinks.output import Output

_MODEL_FILE = "compressor.json"


@dataclass(frozen=True)
class Compressor:
    """A fitted PCA model. These fields hold its entire state."""

    features: Sequence[str]
    means: list[float]
    deviations: list[float]
    components: list[list[float]]
    """Orthonormal principal axes in the standardized feature space."""
    noise_threshold: float | None = None
    """The reconstruction error threshold for classifying a row as noise."""

    def save(self, output: Output) -> None:
        output.publish(
            MODEL_SUBDIR,
            lambda folder: folder.write_text(_MODEL_FILE, json.dumps(asdict(self))),
        )

    @classmethod
    def load(cls, output: Output) -> "Compressor":
        return cls(**json.loads(output.current(MODEL_SUBDIR).read_text(_MODEL_FILE)))

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str], size: int) -> "Compressor":
        """Fit ``size`` components from a single aggregation of the features and their pairwise products.

        Shifting by an arbitrary row keeps the variances numerically stable, and exactly 0 for a constant feature.
        """
        reference_row = np.array(
            rows.select(*features).first() or [0.0] * len(features)
        )
        shifted_df = select_columns(
            rows,
            **{
                name: f"{name} - {number(value)}"
                for name, value in zip(features, reference_row)
            },
        )
        upper_indices = np.triu_indices(len(features))
        terms = (
            *features,
            *(f"{features[i]} * {features[j]}" for i, j in zip(*upper_indices)),
        )
        count, *sums = shifted_df.selectExpr(
            "count(*)", *(f"coalesce(sum({term}), 0D)" for term in terms)
        ).first()
        shifted_means, product_means = np.split(
            np.array(sums) / max(count, 1), [len(features)]
        )
        covariance = -np.outer(shifted_means, shifted_means)
        covariance[upper_indices] += product_means
        stddevs = np.sqrt(covariance.diagonal())
        scale = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
        _, eigenvectors = np.linalg.eigh(covariance * np.outer(scale, scale), UPLO="U")
        return cls(
            features,
            (reference_row + shifted_means).tolist(),
            stddevs.tolist(),
            eigenvectors.T[::-1][:size].tolist(),
        )

    def with_errors(self, rows: DataFrame) -> DataFrame:
        """Add ``energy`` (mean squared z-score) and ``error`` (reconstruction MSE); both are null if any z-score is."""
        z_score_exprs = {
            f"_z_{name}": (
                f"({name} - {number(mean)}) * {number(1 / stddev)}" if stddev else "0D"
            )
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        }
        projection_exprs = {
            f"_code_{index}": " + ".join(
                f"{number(weight)} * {z}" for weight, z in zip(component, z_score_exprs)
            )
            for index, component in enumerate(self.components)
        }
        total_energy, retained_energy = (
            " + ".join(f"{name} * {name}" for name in names)
            for names in (z_score_exprs, projection_exprs)
        )
        residual_energy = f"({total_energy} - ({retained_energy}))"
        return select_columns(
            select_columns(
                select_columns(rows, "*", **z_score_exprs), "*", **projection_exprs
            ),
            *rows.columns,
            energy=f"({total_energy}) / {len(self.features)}",
            error=f"IF({residual_energy} < 0, 0D, {residual_energy}) / {len(self.features)}",
        )
