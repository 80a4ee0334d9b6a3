"""Generate candidates for passage deduplication by self-joining the corpus on its seeds.

A *seed* is a short word n-gram, and its *source* is its first occurrence in the corpus. Matching each
seed only against its source keeps the work linear, however many documents share it.

Each task reads a chunk of documents and sends one source lookup per distinct seed. Responses are routed
to the chunk's *home node*, which also receives the chunk's local duplicates of those seeds (the "echoes"
messages). That node turns the matches into three kinds of hints:

* ``LEAD``: two aligned matches, or one long match, that identify a candidate source document.
* ``SOLID``: a range in which nearly all seeds occur earlier, possibly in different sources.
* ``JUNCTION``: two matched spans from different locations within one passage length. Documents that
  combine the same spans at a similar distance get the same ``key``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.kernels import (
    GOLDEN_GAMMA,
    Batches,
    map_batches,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    slice_batches,
)
from barloom.llm.parcels import MESSAGE_SCHEMA, Exchange, Inbox
from barloom.llm.words import Words, hash_word_spans
from barloom.session import get_shuffle_partitions

LEAD, SOLID, JUNCTION = range(3)
# Long candidate ranges are compared in segments of this many words to bound the work on repetitive text.
SEGMENT_WORDS = 1024
# A *location* packs a task-local document index (high bits) and a word position (this many low bits).
POSITION_BITS = 32

_HINT_SCHEMA = "kind int, doc_id long, start int, end int, source_id long, source_start int, source_end int, key long"
_SEEDS_PER_TASK = 1 << 20
_TYPICAL_WORD_BYTES = 6
# Hash bits that identify a seed within a node. A rare collision only costs an extra comparison.
_KEY_BITS = 31
_NO_MATCHES = np.zeros((5, 0), np.int64)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Match thresholds and seed length for detecting duplicate passages."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    """Every duplicate passage has a seed match if this is at most ``min_identity / (1 - min_identity)``."""

    def __post_init__(self):
        if not 0 < self.seed_words <= self.min_words or not 0 < self.min_identity <= 1:
            raise ValueError(
                "A passage of min_words must hold a seed, and min_identity must lie in (0, 1]"
            )

    @property
    def max_edits(self) -> int:
        """Maximum number of edits allowed in a minimum-length passage."""
        return math.floor(round((1 - self.min_identity) * self.min_words, 6))

    @property
    def least_seeds(self) -> int:
        """Minimum number of seeds a passage shares with its source, as each edit breaks at most ``seed_words``."""
        return max(
            self.min_words - self.seed_words + 1 - self.seed_words * self.max_edits, 1
        )


class _Pieces(NamedTuple):
    """Matched word spans, with source doc_ids (``holders``) and position offsets from the source (``shifts``)."""

    starts: np.ndarray
    ends: np.ndarray
    holders: np.ndarray
    shifts: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Pieces":
        return _Pieces(*(column[indexer] for column in self))


def find_seed_hints(documents: DataFrame, repeats: PassageDedupConfig) -> DataFrame:
    """Return hints for ``documents`` (doc_id, text), each with a ``kind``, doc_id and ``start``/``end`` word range.

    LEAD hints also set source_id, source_start and source_end. JUNCTION hints also set ``key``.
    """
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    exchange = Exchange(
        max(
            get_shuffle_partitions(documents.sparkSession),
            total_bytes // (_TYPICAL_WORD_BYTES * _SEEDS_PER_TASK),
        )
    )
    # Sort so that chunking is deterministic across task retries.
    requests = map_batches(
        documents.sortWithinPartitions("doc_id"),
        partial(_ask, repeats, exchange),
        MESSAGE_SCHEMA,
    )
    responses = exchange.deliver(
        requests, partial(_answer_seed_lookups, exchange), MESSAGE_SCHEMA
    )
    return exchange.deliver(responses, partial(_emit_hints, repeats), _HINT_SCHEMA)


def merge_segment_ranges(
    starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Merge location ranges that share a key and segment, since periodic text produces many of them."""
    ranges = pd.DataFrame(
        dict(start=starts, end=ends, key=keys, segment=starts // SEGMENT_WORDS)
    )
    merged = ranges.groupby(["key", "segment"], as_index=False, sort=False).agg(
        {"start": "min", "end": "max"}
    )
    return merged[["start", "end", "key"]].to_numpy().T


def _iter_seed_chunks(
    repeats: PassageDedupConfig, batches: Batches
) -> Iterator[np.ndarray]:
    """Yield (seed, doc_id, position) arrays in chunks of about a million seeds, without splitting documents."""
    buffer = []
    for batch in slice_batches(batches, "text"):
        words = Words.of(batch["text"])
        seed_counts = np.maximum(words.counts - repeats.seed_words + 1, 0)
        seed_counts[words.counts < repeats.min_words - repeats.max_edits] = 0
        starts = concat_ranges(words.offsets[:-1], seed_counts)
        seeds = hash_word_spans(words.hashes(), starts, repeats.seed_words).view(
            np.int64
        )
        positions = starts - np.repeat(words.offsets[:-1], seed_counts)
        buffer.append(
            np.array(
                [seeds, np.repeat(batch["doc_id"].to_numpy(), seed_counts), positions]
            )
        )
        if sum(part.shape[1] for part in buffer) >= _SEEDS_PER_TASK:
            chunk, buffer = np.hstack(buffer), []
            yield chunk
    if any(part.size for part in buffer):
        yield np.hstack(buffer)


def _match_first_occurrences(
    seeds: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return the row indices of duplicate seeds and their matches to each seed's first occurrence.

    Each document's rows must be sorted by position.
    """
    index_bits = len(seeds).bit_length()
    packed = np.sort(seeds << index_bits | np.arange(len(seeds)))
    is_duplicate = (packed[1:] ^ packed[:-1]) >> index_bits == 0
    packed = packed[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    rows = packed & (1 << index_bits) - 1
    group_offsets = run_offsets(packed >> index_bits)

    def group_min(values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.minimum.reduceat(values, group_offsets[:-1]), np.diff(group_offsets)
        )

    first_rows = group_min(
        np.where(doc_ids[rows] == group_min(doc_ids[rows]), rows, len(seeds))
    )
    duplicate_rows, first_rows = np.divmod(
        np.sort((rows << index_bits | first_rows)[rows != first_rows]), 1 << index_bits
    )
    return duplicate_rows, [
        doc_ids[duplicate_rows],
        positions[duplicate_rows],
        doc_ids[first_rows],
        positions[first_rows],
    ]


def _ask(repeats: PassageDedupConfig, exchange: Exchange, batches: Batches):
    for chunk in _iter_seed_chunks(repeats, batches):
        duplicate_rows, local_matches = _match_first_occurrences(*chunk)
        seeds, doc_ids, positions = (
            np.delete(column, duplicate_rows) for column in chunk
        )
        home_node = int(mix64(doc_ids[:1].view(np.uint64))[0]) % exchange.nodes
        target_nodes = (seeds >> _KEY_BITS) % exchange.nodes
        keys = seeds & (1 << _KEY_BITS) - 1
        yield exchange.parcels(
            "asks",
            home_node,
            target_nodes,
            keys,
            doc_ids,
            positions,
            np.full(len(keys), home_node),
        )
        yield exchange.parcels(
            "echoes",
            home_node,
            np.full(len(local_matches[0]), home_node),
            *local_matches,
        )


def _answer_seed_lookups(exchange: Exchange, node: int, inbox: Inbox):
    if "echoes" in inbox:
        yield exchange.parcels("echoes", node, *inbox.pop("echoes"))
    if "asks" in inbox:
        _, *requests, home_nodes = inbox["asks"]
        duplicate_rows, matches = _match_first_occurrences(*requests)
        yield exchange.parcels("answers", node, home_nodes[duplicate_rows], *matches)


def _emit_hints(repeats: PassageDedupConfig, _: int, inbox: Inbox):
    doc_ids, locations, source_doc_ids, source_positions = _collect_matches(
        inbox.pop("answers", _NO_MATCHES), inbox.pop("echoes", _NO_MATCHES)
    )

    def build_hints(
        kind: int, starts, ends, source_ids=0, source_starts=0, source_ends=0, keys=0
    ):
        doc_indices, positions = np.divmod(starts, 1 << POSITION_BITS)
        base_columns = kind, doc_ids[doc_indices], positions, positions + ends - starts
        return np.array(
            np.broadcast_arrays(
                *base_columns, source_ids, source_starts, source_ends, keys
            )
        )

    shifts = locations % (1 << POSITION_BITS) - source_positions
    span_offsets = run_offsets(
        locations - np.arange(len(locations)),
        locations // SEGMENT_WORDS,
        source_doc_ids,
        shifts,
    )
    spans = _Pieces(locations, locations, source_doc_ids, shifts).take(
        span_offsets[:-1]
    )
    spans = spans._replace(ends=locations[span_offsets[1:] - 1] + repeats.seed_words)
    spans = spans.take(
        np.lexsort((spans.shifts, spans.holders, spans.starts >> POSITION_BITS))
    )
    spans = spans.take(spans.holders < doc_ids[spans.starts >> POSITION_BITS])
    yield build_hints(SOLID, *_find_low_seed_ranges(repeats, locations))
    if len(spans.starts):
        yield build_hints(LEAD, *_find_candidate_ranges(repeats, spans))
        starts, ends, keys = merge_segment_ranges(
            *_find_junctions(repeats, _merge_pieces(repeats, spans))
        )
        yield build_hints(JUNCTION, starts, ends, keys=keys)


def _collect_matches(
    responses: np.ndarray, local_matches: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a home node's doc_ids, its sorted match locations, and each match's source doc_id and position."""
    doc_ids = np.sort(
        pd.unique(np.concatenate([responses[1], local_matches[1], local_matches[3]]))
    )

    def pack_locations(ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(doc_ids, ids) << POSITION_BITS | positions

    response_locations, unique_indices = np.unique(
        pack_locations(*responses[1:3]), return_index=True
    )
    lookup_indices = pd.Index(response_locations).get_indexer(
        pack_locations(*local_matches[3:])
    )
    local_matches[3:, lookup_indices >= 0] = responses[
        3:, unique_indices[lookup_indices[lookup_indices >= 0]]
    ]
    locations, order = np.unique(
        np.concatenate([response_locations, pack_locations(*local_matches[1:3])]),
        return_index=True,
    )
    return (
        doc_ids,
        locations,
        *np.hstack([responses[3:, unique_indices], local_matches[3:]])[:, order],
    )


def _group_offsets(spans: _Pieces, is_boundary: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of spans with the same document and source, also splitting at ``is_boundary``."""
    return run_offsets(
        spans.starts >> POSITION_BITS,
        spans.holders,
        lengths_to_offsets(is_boundary)[: len(spans.starts)],
    )


def _find_candidate_ranges(repeats: PassageDedupConfig, spans: _Pieces) -> np.ndarray:
    """Return the range, source doc_id and source range for each segment of each band of nearby diagonals.

    Isolated spans with fewer than ``least_seeds`` seeds are dropped. If one belongs to a duplicate passage,
    the rest of that passage first occurs elsewhere, a case covered by SOLID and JUNCTION hints.
    """
    band_ids = offsets_to_parent_indices(
        _group_offsets(spans, np.diff(spans.shifts) > 2 * repeats.max_edits)
    )
    seed_counts = np.bincount(
        band_ids, spans.ends - spans.starts - repeats.seed_words + 1
    )
    is_candidate = ((seed_counts >= repeats.least_seeds) | (np.bincount(band_ids) > 1))[
        band_ids
    ]
    starts, ends, source_ids, shifts = spans.take(is_candidate)
    source_starts = starts % (1 << POSITION_BITS) - shifts
    candidates = pd.DataFrame(
        dict(
            start=starts,
            end=ends,
            holder=source_ids,
            held_at=source_starts,
            held_to=source_starts + ends - starts,
        )
    )
    aggregations = {
        "start": "min",
        "end": "max",
        "holder": "min",
        "held_at": "min",
        "held_to": "max",
    }
    return (
        candidates.groupby([band_ids[is_candidate], starts // SEGMENT_WORDS])
        .agg(aggregations)
        .to_numpy()
        .T
    )


def _find_low_seed_ranges(
    repeats: PassageDedupConfig, locations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find windows of ``min_words`` with too few first-occurrence seeds for a later copy to get a LEAD hint.

    Overlapping windows are merged.
    """
    seeds_per_window = repeats.min_words - repeats.seed_words + 1
    last_locations = locations[seeds_per_window - repeats.least_seeds :]
    window_indices = np.flatnonzero(
        last_locations - locations[: len(last_locations)] < seeds_per_window
    )
    starts = np.maximum(
        last_locations[window_indices] - seeds_per_window + 1,
        locations[window_indices] >> POSITION_BITS << POSITION_BITS,
    )
    ends = locations[window_indices] + repeats.min_words
    group_offsets = run_offsets(
        lengths_to_offsets(starts[1:] >= ends[:-1])[: len(starts)]
    )
    return starts[group_offsets[:-1]], ends[group_offsets[1:] - 1]


def _merge_pieces(repeats: PassageDedupConfig, spans: _Pieces) -> _Pieces:
    """Merge nearby spans on the same diagonal, sort by location, and drop spans contained in another."""
    group_offsets = _group_offsets(
        spans,
        (np.diff(spans.shifts) != 0)
        | (spans.starts[1:] - spans.ends[:-1] > repeats.max_edits),
    )
    spans = spans.take(group_offsets[:-1])._replace(
        ends=spans.ends[group_offsets[1:] - 1]
    )
    spans = spans.take(np.argsort(spans.starts))
    return spans.take(np.diff(np.maximum.accumulate(spans.ends), prepend=0) > 0)


def _find_junctions(
    repeats: PassageDedupConfig, spans: _Pieces
) -> tuple[np.ndarray, ...]:
    """Pair up spans in passage-length windows with at least ``min_identity`` coverage.

    A window's first span is paired with its last, and each span with the next. Each key encodes the two
    sources and the spans' relative shift. The shift is bucketed on two staggered grids, so documents whose
    relative shifts differ by at most ``max_edits`` share at least one key.
    """
    starts, ends, source_ids, shifts = spans
    indices = np.arange(len(starts))
    cum_coverage = np.cumsum(ends - np.maximum(starts, np.append(0, ends[:-1])))
    last_indices = np.minimum(
        np.maximum(np.searchsorted(ends, starts + repeats.min_words), indices + 1),
        indices[-1],
    )
    window_lengths = ends[last_indices] - starts
    is_window_start = (window_lengths >= repeats.min_words) & (
        cum_coverage[last_indices] - cum_coverage + ends - starts
        >= repeats.min_identity * window_lengths
    )
    next_indices = np.searchsorted(starts, ends)
    next_in_window = next_indices <= np.maximum.accumulate(
        last_indices * is_window_start
    )
    is_window_start &= (last_indices > indices) & (last_indices != next_indices)
    left = np.append(indices[is_window_start], indices[next_in_window])
    right = np.append(last_indices[is_window_start], next_indices[next_in_window])

    pair_hashes = mix64(
        mix64(source_ids[left].view(np.uint64) + GOLDEN_GAMMA)
        + source_ids[right].view(np.uint64)
    )
    step = repeats.max_edits + 1
    buckets = (
        2 * ((shifts[right] - shifts[left] + grid * step) // (2 * step)) + grid
        for grid in (0, 1)
    )
    keys = np.concatenate([pair_hashes.view(np.int64) + bucket for bucket in buckets])
    junction_starts = np.maximum(starts[left], ends[left] - repeats.min_words)
    junction_ends = np.minimum(ends[right], starts[right] + repeats.min_words)
    return np.tile(junction_starts, 2), np.tile(junction_ends, 2), keys
