"""Identify languages with error-correcting output codes.

Each language has a code word of +1 and -1 bits, and each bit has a linear classifier over hashed
byte n-grams. A text is assigned the language whose code word best fits its bit margins, which
tolerates a few bit errors. The classifiers are fitted in closed form from n-gram counts over all labelled text.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.kernels import Batches, map_batches, map_slices, share, slice_batches
from barloom.llm.words import NON_LETTER_TABLE, normalize_text_bytes

UNDETERMINED = "und"

_BUCKET_BITS = 14
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Odd hash multipliers, keyed by n-gram length in bytes.
_NGRAM_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_TWO_SPACES = 0x2020
_MAX_EXHAUSTIVE_LANGUAGES = 6
_RIDGE_PENALTY = 1e-6
# Shrink margins towards 0 as if each text had this many extra uninformative n-grams.
_SMOOTHING_NGRAMS = 16
_SCORE_SCALE = 6.0
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    code_words: np.ndarray
    """One row per language and one column per bit; same shape as ``bit_weights``."""
    classifiers: np.ndarray
    """One row of n-gram weights per bit."""
    bit_weights: np.ndarray
    """Per-bit accuracy on each language's training texts, normalized so that each row sums to 1."""

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Compute the margin per text and bit. Margins are near +1 or -1 for a text that is typical of a language."""
        margins = np.zeros((len(texts), len(self.classifiers)))
        for row, counts in enumerate(_count_ngrams(texts)):
            margins[row] = (
                self.classifiers
                @ counts.astype(np.float32)
                / (counts.sum() + _SMOOTHING_NGRAMS)
            )
        return margins

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the weighted exponential loss of each text's margins against each language's code word."""
        margins = np.clip(margins, -1, 1)
        positive_weights = self.bit_weights * (self.code_words > 0)
        negative_weights = self.bit_weights * (self.code_words < 0)
        return (
            np.exp(-margins) @ positive_weights.T + np.exp(margins) @ negative_weights.T
        )


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit a model on the full texts of all ``examples`` (text, lang). Model size scales with languages, not rows.

    Rows with a null in either column are skipped, duplicate rows are each counted, and other columns are
    ignored. A model fitted on no examples labels every text as undetermined.
    """
    examples = examples.select("lang", "text").dropna()
    languages = sorted(row.lang for row in examples.select("lang").distinct().collect())
    code_words = build_output_code(len(languages))
    if not languages:
        return LanguageModel(
            (), code_words, np.zeros((0, _NUM_BUCKETS), np.float32), code_words
        )

    counts = _sum_by_language(examples, languages, _NUM_BUCKETS, _count_ngrams)
    model = LanguageModel(
        tuple(languages),
        code_words,
        _fit_bit_classifiers(counts, code_words),
        code_words,
    )
    broadcast_model = share(examples.sparkSession, model)
    num_bits = code_words.shape[1]

    def encode_margin_signs(texts: pa.Array) -> np.ndarray:
        margins = broadcast_model.value.margins(texts)
        return np.hstack([margins > 0, margins <= 0])

    positive_counts, negative_counts = np.hsplit(
        _sum_by_language(examples, languages, 2 * num_bits, encode_margin_signs), 2
    )
    correct_counts = np.where(code_words > 0, positive_counts, negative_counts) + 1
    return replace(
        model, bit_weights=correct_counts / correct_counts.sum(axis=1, keepdims=True)
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_gap: float = 0.3
) -> DataFrame:
    """Return doc_id, lang_pred, a score from 0 to 1 and ``ambiguous`` for each row of ``documents`` (doc_id, text).

    A text is ambiguous if the second-best language's loss is within ``min_gap`` of the best; ties
    resolve to the first language in code point order. A text that is null or has no letters is labelled
    ``und`` with score 0 and marked ambiguous. Duplicate rows and null ids are preserved, other columns
    are ignored, and no shuffle is required.
    """
    broadcast_model = share(documents.sparkSession, model)
    labels = np.array([*model.languages, UNDETERMINED], dtype=object)

    def predict_batch(batch: pa.RecordBatch):
        if len(labels) == 1:
            return (
                batch["doc_id"],
                labels.repeat(len(batch)),
                np.zeros(len(batch)),
                np.ones(len(batch), dtype=bool),
            )
        has_letter = (
            pc.match_substring_regex(batch["text"], r"\p{L}")
            .fill_null(False)
            .to_numpy(False)
        )
        losses = broadcast_model.value.losses(
            broadcast_model.value.margins(batch["text"])
        )
        gaps = losses - losses.min(axis=1, keepdims=True)
        scores = has_letter / np.exp(-_SCORE_SCALE * gaps).sum(axis=1)
        ambiguous = ~has_letter | ((gaps <= min_gap).sum(axis=1) > 1)
        return (
            batch["doc_id"],
            labels[np.where(has_letter, losses.argmin(axis=1), -1)],
            scores,
            ambiguous,
        )

    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return map_slices(
        documents.select("doc_id", "text"), "text", predict_batch, schema, _SLICE_BYTES
    )


def build_output_code(num_languages: int) -> np.ndarray:
    """Build code words that differ in at least half their bits: exhaustive for a few languages, otherwise Hadamard."""
    if num_languages < 2:
        return np.ones((num_languages, 1))
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        return np.array(
            [
                (1, *other_bits)
                for other_bits in product((1, -1), repeat=num_languages - 1)
            ][1:],
            dtype=float,
        ).T
    return reduce(
        np.kron, [[[1.0, 1.0], [1.0, -1.0]]] * math.ceil(math.log2(num_languages))
    )[:num_languages, 1:]


def _fit_bit_classifiers(counts: np.ndarray, code_words: np.ndarray) -> np.ndarray:
    """Fit a ridge regression per bit over language log-likelihoods, mapping each language's mean text to its bit."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probs = np.log(frequencies + 0.1 / _NUM_BUCKETS)
    basis = np.vstack([log_probs - log_probs.mean(axis=0), np.ones(_NUM_BUCKETS)])
    means = frequencies @ basis.T
    coefficients = np.linalg.solve(
        means.T @ means + _RIDGE_PENALTY * np.eye(len(basis)), means.T @ code_words
    )
    return (coefficients.T @ basis).astype(np.float32)


def _count_ngrams(texts: pa.Array):
    """Yield hashed n-gram counts for each text. Runs of symbols and digits are uninformative and are skipped."""
    data, offsets = normalize_text_bytes(texts, NON_LETTER_TABLE)
    four_grams = np.ndarray(
        len(data), "<u4", np.pad(data, (0, 3), constant_values=0x20), strides=1
    ).copy()
    is_double_space = (four_grams & 0xFFFF) == _TWO_SPACES
    buckets = np.empty((len(data), len(_NGRAM_HASH_MULTIPLIERS)), np.uint16)
    is_valid = np.ones(len(data), dtype=bool)
    for column, (length, multiplier) in enumerate(_NGRAM_HASH_MULTIPLIERS.items()):
        is_valid[: len(data) - length + 2] &= ~is_double_space[length - 2 :]
        buckets[:, column] = (
            (four_grams & (1 << 8 * length) - 1) * multiplier >> 32 - _BUCKET_BITS
        ) * is_valid
    for start, end in pairwise(offsets.tolist()):
        counts = np.bincount(buckets[start:end].ravel(), minlength=_NUM_BUCKETS)
        counts[0] = 0
        yield counts


def _sum_by_language(
    examples: DataFrame, languages: list[str], vector_size: int, vectorize
) -> np.ndarray:
    """Sum per-text vectors by language. Each partition emits one partial sum per language and dimension."""
    language_indices = {language: index for index, language in enumerate(languages)}

    def sum_partition(batches: Batches):
        sums = np.zeros((len(languages), vector_size), np.int64)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            for language, vector in zip(
                batch["lang"].to_pylist(), vectorize(batch["text"])
            ):
                sums[language_indices[language]] += vector
        yield np.flatnonzero(sums), sums[sums != 0]

    cell_sums = (
        map_batches(examples, sum_partition, "cell long, sum long")
        .groupBy("cell")
        .agg(F.sum("sum"))
        .toArrow()
    )
    return np.bincount(
        cell_sums[0].to_numpy(), cell_sums[1].to_numpy(), len(languages) * vector_size
    ).reshape(-1, vector_size)
