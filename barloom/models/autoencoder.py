"""A small autoencoder, trained with full-batch gradients that are summed on the executors.

The encoder and decoder are each a linear map plus one hidden tanh layer. They are initialized from the
principal components with zero hidden-to-output weights, so training can only improve on the PCA baseline.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barloom.models.classifier import MODEL_SUBDIR
from barloom.models.compression import Compressor
from barloom.models.optimizer import minimize, sum_vectors
from barloom.operators.groups import to_nested_lists
from barloom.sinks.output import Output

_MODEL_FILE = "autoencoder.json"
_OUTPUT_SCHEMA = (
    "code array<double>, rebuilt array<double>, error double, linear_error double"
)
_HIDDEN_UNITS = 32
_SEED = 7


class Half(NamedTuple):
    """The weights of the encoder or of the decoder."""

    direct: np.ndarray
    bias: np.ndarray
    inward: np.ndarray
    hidden_bias: np.ndarray
    outward: np.ndarray

    @classmethod
    def linear(cls, linear_weights: np.ndarray, rng: np.random.Generator) -> "Half":
        input_dim, output_dim = linear_weights.shape
        hidden_weights = rng.normal(size=(input_dim, _HIDDEN_UNITS))
        hidden_bias = rng.normal(size=_HIDDEN_UNITS)
        return cls(
            linear_weights,
            np.zeros(output_dim),
            hidden_weights / input_dim**0.5,
            hidden_bias,
            np.zeros((_HIDDEN_UNITS, output_dim)),
        )

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outputs and the hidden activations."""
        hidden = np.tanh(inputs @ self.inward + self.hidden_bias)
        return inputs @ self.direct + hidden @ self.outward + self.bias, hidden

    def backward(
        self, inputs: np.ndarray, hidden: np.ndarray, output_grad: np.ndarray
    ) -> tuple["Half", np.ndarray]:
        """Backpropagate ``output_grad`` and return the loss gradients with respect to the weights and the inputs."""
        preactivation_grad = output_grad @ self.outward.T * (1 - hidden**2)
        weight_grad = Half(
            inputs.T @ output_grad,
            output_grad.sum(axis=0),
            inputs.T @ preactivation_grad,
            preactivation_grad.sum(axis=0),
            hidden.T @ output_grad,
        )
        return (
            weight_grad,
            output_grad @ self.direct.T + preactivation_grad @ self.inward.T,
        )


@dataclass(frozen=True)
class Autoencoder:
    linear: Compressor
    """The PCA model: feature names, scaling parameters and principal components."""
    encoder: Half
    decoder: Half

    @classmethod
    def untrained(cls, pca: Compressor) -> "Autoencoder":
        components = np.array(pca.components)
        rng = np.random.default_rng(_SEED)
        return cls(pca, Half.linear(components.T, rng), Half.linear(components, rng))

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], size: int, passes: int
    ) -> "Autoencoder":
        """Fit a ``size``-dimensional encoding of non-null ``features`` in at most ``passes`` passes over materialized ``rows``."""
        initial_model, rows = cls.untrained(
            Compressor.fit(rows, features, size)
        ), rows.select(*features)
        return initial_model.having(
            minimize(
                lambda weights: initial_model.having(weights).mean_loss(rows),
                initial_model.weights,
                passes,
            )
        )

    def save(self, output: Output) -> None:
        model_json = json.dumps(
            {"linear": asdict(self.linear), "weights": self.weights.tolist()}
        )
        output.publish(
            MODEL_SUBDIR, lambda folder: folder.write_text(_MODEL_FILE, model_json)
        )

    @classmethod
    def load(cls, output: Output) -> "Autoencoder":
        model_state = json.loads(output.current(MODEL_SUBDIR).read_text(_MODEL_FILE))
        return cls.untrained(Compressor(**model_state["linear"])).having(
            np.array(model_state["weights"])
        )

    @property
    def weights(self) -> np.ndarray:
        return _flatten_arrays(*self.encoder, *self.decoder)

    def having(self, weights: np.ndarray) -> "Autoencoder":
        params = (*self.encoder, *self.decoder)
        chunks = np.split(weights, np.cumsum([param.size for param in params]))
        new_params = [
            chunk.reshape(param.shape) for chunk, param in zip(chunks, params)
        ]
        return Autoencoder(
            self.linear,
            Half(*new_params[: len(self.encoder)]),
            Half(*new_params[len(self.encoder) :]),
        )

    def mean_loss(self, rows: DataFrame) -> tuple[float, np.ndarray]:
        """Return the mean reconstruction error over all rows and its gradient with respect to the weights."""
        count, total_loss, *gradient = sum_vectors(
            rows, self._loss_sums, 2 + len(self.weights)
        )
        return total_loss / max(count, 1), np.array(gradient) / max(count, 1)

    def with_codes(self, rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns`` plus each row's latent code, standardized reconstruction, and autoencoder and PCA MSE."""
        schema = StructType(
            rows.select(*keep_columns).schema.fields
            + StructType.fromDDL(_OUTPUT_SCHEMA).fields
        )
        components = np.array(self.linear.components)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inputs = self._standardized(batch)
                codes, _ = self.encoder.forward(inputs)
                reconstructed, _ = self.decoder.forward(codes)
                projected = inputs @ components.T @ components
                errors = (
                    ((estimate - inputs) ** 2).mean(axis=1)
                    for estimate in (reconstructed, projected)
                )
                new_columns = [
                    to_nested_lists(codes),
                    to_nested_lists(reconstructed),
                    *errors,
                ]
                yield pa.record_batch(
                    [batch[name] for name in keep_columns] + new_columns,
                    names=schema.names,
                )

        return rows.mapInArrow(encode_batches, schema)

    def _standardized(self, batch: pa.RecordBatch) -> np.ndarray:
        centred = (
            np.column_stack([batch[name].to_numpy() for name in self.linear.features])
            - self.linear.means
        )
        return centred * [1 / std if std else 0 for std in self.linear.deviations]

    def _loss_sums(self, batch: pa.RecordBatch) -> np.ndarray:
        inputs = self._standardized(batch)
        codes, encoder_hidden = self.encoder.forward(inputs)
        reconstructed, decoder_hidden = self.decoder.forward(codes)
        residuals = reconstructed - inputs
        decoder_grad, code_grad = self.decoder.backward(
            codes, decoder_hidden, 2 * residuals / inputs.shape[1]
        )
        encoder_grad, _ = self.encoder.backward(inputs, encoder_hidden, code_grad)
        return _flatten_arrays(
            len(inputs), (residuals**2).mean(axis=1).sum(), *encoder_grad, *decoder_grad
        )


def _flatten_arrays(*arrays) -> np.ndarray:
    return np.concatenate([np.ravel(array) for array in arrays])
