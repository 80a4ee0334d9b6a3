"""Byte-level BPE with a linear-time backtracking encoder and a lookup-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is unchanged
when re-encoded in isolation. The encoder therefore never replays merges: it takes the longest token
at each position, checks it against the previous token, and backtracks to shorter tokens on failure.

Letter and number character classes come from Arrow's Unicode tables. They are fixed when the tokenizer
is loaded, so all executors pre-tokenize identically regardless of their installed library versions.
"""

import json
import math
import re
import sys
from array import array
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from barloom.llm.kernels import (
    to_list_array,
    flatten_strings,
    map_batches,
    map_slices,
    lengths_to_offsets,
    share,
)

# Matches the pre-tokens that are encoded separately: contractions, words, numbers, punctuation and whitespace.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Characters with the Unicode White_Space property.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.binary()})
_MAX_CACHE_BYTES = 16 << 20
_PAIR_TABLE_ENTRIES = 340_000
_ENCODE_BATCH_BYTES = 1 << 20
_DECODE_BATCH_ROWS = 512


class Tokenizer:
    """Byte-level BPE tokenizer loaded from a local ``tokenizer.json``, with lookup tables for encoding and decoding."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        byte_decoder = _build_unicode_to_byte_map()
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, token in (vocab | self.special).items():
            self.tokens[token] = (
                text.encode()
                if text in self.special
                else text.translate(byte_decoder).encode("latin-1")
            )

        self.made_at = {vocab[chr(code_point)]: -1 for code_point in byte_decoder}
        self.parts, self.merges = {}, {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            # Skip unreachable merges, where an earlier merge always applies across the pair's boundary first.
            if all(part in self.made_at for part in pair) and self.compatible(*pair):
                self.merges[pair], self.parts[token], self.made_at[token] = (
                    rank,
                    pair,
                    rank,
                )
        self._pieces = _build_pretokenizer_pattern()
        self._pair_table = {}
        self._memo = pa.record_batch([[], []], _CACHE_SCHEMA)

    def compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent.

        Undoes their merges in reverse order and checks that no merge across their boundary would have applied first.
        """
        rank_limit = math.inf
        while self.merges.get((left, right), math.inf) >= rank_limit:
            if self.made_at[left] > self.made_at[right]:
                rank_limit = self.made_at[left]
                left = self.parts[left][1]
            elif right in self.parts:
                # When the same merge applies at two positions, the leftmost takes priority.
                rank_limit = self.made_at[right] + 1
                right = self.parts[right][0]
            else:
                return True
        return False

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode one pre-token. Each position is backtracked from at most once, which keeps the runtime linear."""
        automaton, longest_prefix = self._matcher
        tokens = self.tokens
        pair_cache = self._pair_table
        vocab_size = len(self.tokens)
        # The piece is scanned in reverse, so a byte's position is the number of bytes that follow it.
        longest_match = dict(
            reversed(list(automaton.iter(piece[::-1].decode("latin-1"))))
        )
        pos = len(piece) - 1
        token_ids = []
        failed_positions = set()
        token = longest_match.get(pos)
        while pos >= 0:
            next_pos = pos - len(tokens[token])
            is_valid = next_pos not in failed_positions
            if is_valid and token_ids:
                pair_key = token_ids[-1] * vocab_size + token
                if (is_valid := pair_cache.get(pair_key)) is None:
                    is_valid = pair_cache[pair_key] = self.compatible(
                        token_ids[-1], token
                    )
            if is_valid:
                token_ids.append(token)
                pos, token = next_pos, longest_match.get(next_pos)
            elif (token := longest_prefix[token]) is None:
                failed_positions.add(pos)
                token = token_ids.pop()
                pos += len(tokens[token])
        return token_ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Encoded words are cached, and eviction keeps the oldest entries."""
        data, offsets = flatten_strings(texts.fill_null(""))
        boundaries = _find_word_boundaries(data, offsets)
        words = pc.dictionary_encode(_to_binary_array(boundaries, data))
        if (
            self._memo.nbytes > _MAX_CACHE_BYTES
            or len(self._pair_table) > _PAIR_TABLE_ENTRIES
        ):
            self._memo, self._pair_table = self._memo[: len(self._memo) // 2], {}
        dict_indices = (
            pc.index_in(self._memo["word"], words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        uncached_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._memo) + np.arange(
            len(uncached_words)
        )
        encoded = list(map(self._encode_word, uncached_words.to_numpy(False)))
        self._memo = pa.concat_batches(
            [self._memo, pa.record_batch([uncached_words, encoded], _CACHE_SCHEMA)]
        )
        ids, id_offsets = flatten_strings(
            self._memo["ids"].take(cache_indices).take(words.indices)
        )
        return to_list_array(
            id_offsets[np.searchsorted(boundaries, offsets)] // 4, ids.view(np.int32)
        )

    def decode(self, token_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text by gathering the tokens' bytes from the offset table."""
        ids = token_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self.tokens)), len(self.tokens), ids)
        data, offsets = flatten_strings(self._offset_table.take(ids))
        texts = _to_binary_array(
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(token_lists).fill_null(0).to_numpy()
                )
            ],
            data,
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_word(self, word: bytes) -> bytes:
        if word.removeprefix(b" ").isalpha():
            return array("i", self.encode_piece(word)).tobytes()
        (split_special_tokens, pretokenize), ids = self._splitters, array("i")
        for segment in split_special_tokens(word.decode(errors="replace")):
            if segment in self.special:
                ids.append(self.special[segment])
            else:
                for piece in pretokenize(segment):
                    ids.fromlist(self.encode_piece(piece.encode()))
        return ids.tobytes()

    @cached_property
    def _matcher(self) -> tuple[ahocorasick.Automaton, list[int | None]]:
        """An Aho-Corasick automaton over the reversed tokens, and each token's longest proper prefix token."""
        reachable_vocab = {self.tokens[token]: token for token in self.made_at}
        automaton = ahocorasick.Automaton()
        longest_prefix = [None] * len(self.tokens)
        for text, token in reachable_vocab.items():
            automaton.add_word(text[::-1].decode("latin-1"), token)
            while longest_prefix[token] is None and (text := text[:-1]):
                longest_prefix[token] = reachable_vocab.get(text)
        automaton.make_automaton()
        return automaton, longest_prefix

    @cached_property
    def _splitters(self):
        special_pattern = (
            "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
            or "(?!)"
        )
        return (
            re.compile(f"({special_pattern})").split,
            re.compile(self._pieces).findall,
        )

    @cached_property
    def _offset_table(self) -> pa.Array:
        return pa.array([*self.tokens, b""], pa.large_binary())


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Load a tokenizer from a local file and broadcast it. The broadcast size scales with the vocabulary."""
    return share(spark, Tokenizer(path))


def encode(
    documents_df: DataFrame, tokenizer: Broadcast, decoded: bool = False
) -> DataFrame:
    """Tokenize the full text of each row in ``documents_df`` (doc_id, text), returning doc_id and ``token_ids``.

    If ``decoded`` is true, the same pass also returns the ``text`` that ``decode`` would produce.

    Special tokens that appear literally in the text map to their own ids; none are added. Null and
    empty texts produce no tokens. Duplicate rows and null ids are preserved, and other columns are
    ignored. No shuffle is required.
    """

    def encode_batch(batch: pa.RecordBatch):
        token_ids = tokenizer.value.encode(batch["text"])
        return [batch["doc_id"], token_ids] + (
            [tokenizer.value.decode(token_ids)] if decoded else []
        )

    schema = _DECODED_SCHEMA if decoded else _ENCODED_SCHEMA
    return map_slices(
        documents_df.select("doc_id", "text"),
        "text",
        encode_batch,
        schema,
        _ENCODE_BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Decode each row of ``encoded_df`` (doc_id, token_ids), returning those two columns and ``text``.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD. Special tokens are included as literal text.
    """

    def decode_batches(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
                chunk = batch[start : start + _DECODE_BATCH_ROWS]
                yield chunk["doc_id"], chunk["token_ids"], tokenizer.value.decode(
                    chunk["token_ids"]
                )

    return map_batches(
        encoded_df.select("doc_id", "token_ids"), decode_batches, _DECODED_SCHEMA
    )


def _build_pretokenizer_pattern() -> str:
    """Build the pre-tokenizer regex, with the letter and number classes expanded to code point ranges."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    characters = _to_binary_array(
        np.append(np.flatnonzero(data >> 6 != 0b10), len(data)), data
    ).cast(pa.large_string())

    def to_char_ranges(is_member: pa.Array) -> str:
        bounds = np.flatnonzero(
            np.diff(is_member.to_numpy(False), prepend=False, append=False)
        )
        return "".join(
            f"{chr(start)}-{chr(end - 1)}" for start, end in bounds.reshape(-1, 2)
        )

    letters = to_char_ranges(pc.utf8_is_alpha(characters))
    numbers = to_char_ranges(pc.utf8_is_numeric(characters))
    return _PRETOKENIZER_TEMPLATE.format(L=letters, N=numbers, S=_WHITESPACE_CHARS)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no pre-token crosses.

    These are text boundaries, spaces or newlines after non-whitespace, and periods or commas after a-z.
    """
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data[np.maximum(spaces - lag, 0)] for lag in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace has the lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    after_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    after_letter = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[spaces[~after_space]] = is_boundary[punctuation[after_letter]] = (
        is_boundary[offsets]
    ) = True
    return np.flatnonzero(is_boundary)


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes represent themselves; the rest are numbered from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_bpe = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    unsupported = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in config["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            re.search(r"[\s.,]", token["content"]),
        ]
    if not is_byte_bpe or any(unsupported):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, affixes, dropout or stripping"
        )
