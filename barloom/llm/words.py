"""Tokenize batches of texts into words, and hash words and word spans."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.llm.kernels import (
    GOLDEN_GAMMA,
    flatten_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")
_LIMB_BYTES = 8


def _build_translation_table(separators: str) -> bytes:
    return bytes(
        _SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


# Byte translation tables that lowercase A to Z and map word separators to spaces.
WHITESPACE_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)
NON_LETTER_TABLE = _build_translation_table(
    string.whitespace + string.punctuation + string.digits
)
NON_ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


def word_count(text_column: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(
        F.coalesce(text_column, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


def normalize_text_bytes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the translated bytes and offsets. Null counts as empty."""
    texts = texts.cast(pa.string()).fill_null("")
    data, offsets = flatten_strings(pc.binary_join_element_wise("", texts, "", " "))
    return np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as byte ranges in one contiguous buffer."""

    data: np.ndarray
    text_starts: np.ndarray
    """The offset of each text's first byte in ``data``."""
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    """The index of each text's first word, followed by the total number of words."""

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
    ) -> "Words":
        data, text_offsets = normalize_text_bytes(texts, translation_table)
        in_word = data != _SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            text_offsets[:-1] + 1,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its limbs (eight-byte chunks)."""
        lengths = self.ends - self.starts
        hashes = self.limb_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > _LIMB_BYTES)
        if len(long_words):
            num_extra_limbs = (lengths[long_words] - 1) // _LIMB_BYTES
            word_indices = np.repeat(long_words, num_extra_limbs)
            byte_offsets = _LIMB_BYTES * concat_ranges(
                np.ones_like(num_extra_limbs), num_extra_limbs
            )
            extra_hashes = self.limb_hashes(
                self.starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            )
            hashes[long_words] += np.add.reduceat(
                extra_hashes, lengths_to_offsets(num_extra_limbs)[:-1]
            )
        return hashes

    def limb_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash the length and first eight bytes of each byte range."""
        padded = np.concatenate([self.data, np.zeros(_LIMB_BYTES, np.uint8)])
        limbs = np.ndarray(len(self.data), "<u8", padded, strides=1)[starts]
        limbs <<= (8 * np.maximum(_LIMB_BYTES - lengths, 0)).view(np.uint64)
        return mix64(limbs + lengths.view(np.uint64) * GOLDEN_GAMMA)


def hash_word_spans(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute an order-sensitive rolling hash of each span of word hashes, in time independent of span length."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
