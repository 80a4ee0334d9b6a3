"""Colinear chaining of seed matches between two texts, and alignment along the resulting chains."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from barloom.llm.kernels import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges

# Penalty for each word that a chain skips in either text. A matched word scores 1.
_GAP_COST = 1 / 16
# Extension beyond a chain's outer matches stops once its score (matches minus edits) drops this far below the best.
_X_DROP = 6
_EPSILON = 1e-9


class Match(NamedTuple):
    """An exact match between a text and its source: a run of consecutive seeds on the same diagonal."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree of (score, item) entries with O(log n) point updates and prefix-maximum queries."""

    def __init__(self, slots: int):
        self.tree = [(-math.inf, -1)] * (slots + 1)

    def offer(self, slot: int, entry: tuple[float, int]) -> None:
        node = slot + 1
        while node < len(self.tree):
            self.tree[node] = max(self.tree[node], entry)
            node += node & -node

    def best(self, slots: int) -> tuple[float, int]:
        prefix_max = self.tree[0]
        while slots:
            prefix_max = max(prefix_max, self.tree[slots])
            slots &= slots - 1
        return prefix_max


def candidate_word_mask(
    words: np.ndarray, other: np.ndarray, min_identity: float, min_words: int
) -> np.ndarray:
    """Return a mask of the words (32-bit hashes) that could belong to a passage shared with ``other``.

    There are no false negatives. An edit changes one unigram and at most two bigrams, so a minimum
    fraction of a passage's unigrams and bigrams must also occur in the other text.
    """
    mask = True
    starts = np.arange(len(words))
    unigrams = [text.astype(np.uint16) for text in (words, other)]
    for n, (ngrams, other_ngrams) in (
        (2, [3 * text[:-1] + text[1:] for text in unigrams]),
        (1, unigrams),
    ):
        in_other = np.zeros(1 << 16, dtype=bool)
        min_fraction = 1 - n * (1 - min_identity + _EPSILON)
        in_other.put(other_ngrams, True)
        if (
            np.count_nonzero(is_shared := in_other.take(ngrams))
            < min_fraction * min_words - n + 1
        ):
            return np.zeros(len(words), dtype=bool)
        # Pad the scores: a passage is measured by its longer side, which may extend past the end of this text.
        scores = np.full(1 + len(words) + min_words, -min_fraction)
        scores[1 : 1 + len(ngrams)] += is_shared
        suffix_max = np.maximum.accumulate(scores.cumsum(out=scores)[::-1])
        ends = (
            len(scores)
            + n
            - 2
            - suffix_max.searchsorted(
                scores[: len(words)] - (n - 1) * (1 - min_fraction)
            )
        )
        mask &= np.maximum.accumulate(ends * (ends - starts >= min_words)) > starts
        if not mask.any():
            break
    return mask


def find_maximal_matches(
    words: np.ndarray, source: np.ndarray, min_length: int
) -> list[Match]:
    """Find all maximal exact matches of at least ``min_length`` words between two arrays of 32-bit word hashes.

    Only match endpoints (equal n-grams with different adjacent words) are enumerated, so periodic text takes linear space.
    """
    if min(len(words), len(source)) < min_length:
        return []
    combined = np.concatenate([words, source]).astype(np.uint64)
    stride = 1 << 34
    hashes = reduce(
        lambda acc, offset: acc[:-1] * GOLDEN_GAMMA + combined[offset:],
        range(1, min_length),
        combined,
    )
    order = hashes.argsort()
    ngram_ids = np.zeros(len(hashes), np.int64)
    ngram_ids[order[1:]] = stride * (hashes[order[1:]] != hashes[order[:-1]]).cumsum()
    query_ids = ngram_ids[: len(words) - min_length + 1]
    source_ids = ngram_ids[len(words) :]
    bounds = lengths_to_offsets(
        np.bincount(source_ids // stride, minlength=len(ngram_ids))
    )
    low = bounds[query_ids // stride]
    high = bounds[query_ids // stride + 1]
    # Pad both ends of each text with a sentinel that matches nothing in the other text.
    words, source = np.concatenate([[1 << 32], words, [1 << 32]]), np.concatenate(
        [[2 << 32], source, [2 << 32]]
    )

    def find_endpoints(offset: int) -> tuple[np.ndarray, np.ndarray]:
        keys = query_ids + words[offset : offset + len(query_ids)]
        source_keys = source_ids + source[offset : offset + len(source_ids)]
        order = source_keys.argsort()
        source_keys = np.append(source_keys[order], -1)
        # Skip match interiors, where every source occurrence of the n-gram has the same adjacent word as the query.
        endpoints = (
            (low < high)
            & ((source_keys[low] != keys) | (source_keys[high - 1] != keys))
        ).nonzero()[0]
        equal_start, equal_end = source_keys[:-1].searchsorted(
            [keys[endpoints], keys[endpoints] + 1]
        )
        counts = np.concatenate(
            [equal_start - low[endpoints], high[endpoints] - equal_end]
        )
        positions = np.concatenate([endpoints, endpoints]).repeat(counts)
        source_positions = order[
            concat_ranges(np.concatenate([low[endpoints], equal_end]), counts)
        ]
        diagonal_order = np.lexsort((positions, source_positions - positions))
        return positions[diagonal_order], source_positions[diagonal_order]

    (starts, source_starts), (last_starts, _) = find_endpoints(0), find_endpoints(
        min_length + 1
    )
    return list(
        map(
            Match,
            starts.tolist(),
            source_starts.tolist(),
            (last_starts + min_length - starts).tolist(),
        )
    )


def drop_periodic_matches(matches: Sequence[Match]) -> list[Match]:
    """Drop redundant matches whose words, in both texts, are covered by other matches shifted by whole periods.

    Periodic text matches its source at every offset. Among matches that share (start, source_end) or
    (end, source_start), keep the longest. Among equal-length matches that share a start in one text, bucket
    their starts in the other text by that length and keep the first and last of each bucket.
    """
    matches = sorted(matches, key=attrgetter("length", "start", "source_start"))
    for endpoint_key in (
        attrgetter("start", "source_end"),
        attrgetter("end", "source_start"),
    ):
        longest = set({endpoint_key(match): match for match in matches}.values())
        matches = [match for match in matches if match in longest]
    for fixed_axis, sliding_axis in ((0, 1), (1, 0)):
        bucketed = [
            (
                (match.length, match[fixed_axis], match[sliding_axis] // match.length),
                match,
            )
            for match in matches
        ]
        outermost = {*dict(bucketed).values(), *dict(reversed(bucketed)).values()}
        matches = [match for match in matches if match in outermost]
    return matches


def chain_matches(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Group matches into colinear chains, yielding the highest-scoring chain first.

    A chain's score is its matched word count minus its gap penalties. The penalty is linear, so it splits into
    one term for each end of a gap, and the best predecessor is a prefix-maximum query over source positions.
    """
    matches = sorted(matches)
    ends = [(match.end, match.source_end) for match in matches]
    source_ends = sorted(source_end for _, source_end in ends)
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    score_tree = MaxFenwickTree(len(matches))
    scores = []
    predecessors = []
    for match in matches:
        while pending and ends[pending[-1]][0] <= match.start:
            i = pending.pop()
            score_tree.offer(
                bisect_left(source_ends, ends[i][1]),
                (scores[i] + _GAP_COST * sum(ends[i]), i),
            )
        prefix_max, predecessor = score_tree.best(
            bisect_right(source_ends, match.source_start)
        )
        gain = prefix_max - _GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else None)

    unused = set(range(len(matches)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    words: list,
    source: list,
    chain: Sequence[Match],
    min_identity: float,
    min_words: int = 50,
) -> Iterator[Alignment]:
    """Align two texts between consecutive matches of a chain and yield the spans that qualify as passages.

    A passage starts and ends with a matching word, has at least ``min_words`` words, and has an edit
    rate of at most ``1 - min_identity`` over its longer side. It cannot contain ``min_words / min_identity``
    consecutive words without a seed, so the chain is split at such gaps and each segment is aligned separately.
    """
    gaps = (
        max(right.start - left.end, right.source_start - left.source_end)
        for left, right in pairwise(chain)
    )
    split_points = [
        index for index, gap in enumerate(gaps, 1) if gap > min_words / min_identity
    ]
    for start, stop in pairwise([0, *split_points, len(chain)]):
        path = _build_alignment_path(words, source, chain[start:stop])
        if path[-1].end - path[0].start >= min_words:
            yield from sorted(_extract_passages(path, min_identity, min_words))


def _build_alignment_path(
    words: list, source: list, anchors: Sequence[Match]
) -> list[Match]:
    """Return all matching runs of an alignment through the anchors, including those before, between and after them."""
    start, source_start, _ = anchors[0]
    left_runs = _wavefront_align(
        words[:start][::-1], source[:source_start][::-1], open_end=True
    )
    path = [
        Match(start - run.end, source_start - run.source_end, run.length)
        for run in reversed(left_runs)
    ]
    for anchor, next_anchor in pairwise([*anchors, None]):
        stop, source_stop, _ = next_anchor or (None,) * 3
        right_runs = _wavefront_align(
            words[anchor.end : stop],
            source[anchor.source_end : source_stop],
            open_end=not next_anchor,
        )
        path.append(anchor)
        path += [
            Match(
                anchor.end + run.start, anchor.source_end + run.source_start, run.length
            )
            for run in right_runs
        ]
    return path


def _wavefront_align(words: list, source: list, open_end: bool) -> list[Match]:
    """Return the matching runs of a minimum-edit alignment, tracking the furthest-reaching point on each diagonal.

    The alignment is global unless ``open_end`` is set, in which case it ends at the last point where
    its score (matches minus edits) is highest.
    """
    if not words or not source or not open_end and set(words).isdisjoint(source):
        return []
    wavefront = {0: (0, 0, [])}
    edits = 0
    best_runs = []
    best_score = 0
    while wavefront:
        next_wavefront = {}
        for diagonal, (start, matched, runs) in wavefront.items():
            pos = start
            limit = min(len(words), len(source) - diagonal)
            while pos < limit and words[pos] == source[pos + diagonal]:
                pos += 1
            if pos > start:
                matched = matched + pos - start
                runs = [*runs, Match(start, start + diagonal, pos - start)]
                if matched - edits >= best_score:
                    best_runs, best_score = runs, matched - edits
            if not open_end and pos == len(words) == len(source) - diagonal:
                return runs
            if pos > limit or open_end and matched - edits <= best_score - _X_DROP:
                continue
            for next_diagonal, next_pos in (
                (diagonal, pos + 1),
                (diagonal - 1, pos + 1),
                (diagonal + 1, pos),
            ):
                if next_diagonal not in next_wavefront or next_wavefront[next_diagonal][
                    :2
                ] < (next_pos, matched):
                    next_wavefront[next_diagonal] = next_pos, matched, runs
        wavefront, edits = next_wavefront, edits + 1
    return best_runs


def _extract_passages(
    path: list[Match], min_identity: float, min_words: int
) -> Iterator[Alignment]:
    """Greedily extract the path's highest-scoring passage (matches minus edits), then repeat on either side of it.

    A passage is split at any gap that exceeds the edit budget of a minimum-length passage, provided
    both sides still qualify as passages.
    """
    if len(path) == 1:
        yield Alignment(
            path[0].start, path[0].end, path[0].source_start, path[0].source_end, 0
        )
        return
    starts, source_starts, lengths = np.array(path).T
    ends = starts + lengths
    source_ends = source_starts + lengths
    max_edit_rate = 1 - min_identity + _EPSILON
    gaps = np.maximum(starts[1:] - ends[:-1], source_starts[1:] - source_ends[:-1])
    cum_edits = lengths_to_offsets(gaps)
    cum_matches = lengths_to_offsets(lengths)
    # These matrices are indexed by [first run, last run].
    edits = cum_edits - cum_edits[:, None]
    span_lengths = ends - starts[:, None]
    is_passage = (span_lengths >= min_words) & (
        edits
        <= max_edit_rate
        * np.maximum(span_lengths, source_ends - source_starts[:, None])
    )
    scores = np.where(
        is_passage,
        cum_matches[1:] - cum_matches[:-1, None] - edits * (1 + _EPSILON),
        -np.inf,
    )

    def build_alignment(first: int, last: int) -> Alignment:
        head, tail = path[first], path[last]
        return Alignment(
            head.start,
            tail.end,
            head.source_start,
            tail.source_end,
            int(edits[first, last]),
        )

    pending = [(0, len(path))]
    while pending:
        low, high = pending.pop()
        if is_passage[low:high, low:high].any():
            first, last = low + np.array(
                divmod(scores[low:high, low:high].argmax(), high - low)
            )
            pending += [(low, first), (last + 1, high)]
            for gap_index in first + np.flatnonzero(
                gaps[first:last] > max_edit_rate * min_words
            ):
                if is_passage[first, gap_index] and is_passage[gap_index + 1, last]:
                    yield build_alignment(first, gap_index)
                    first = gap_index + 1
            yield build_alignment(first, last)
