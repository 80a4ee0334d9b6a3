"""Detect near-duplicate documents using fast similarity sketching, LSH banding and exact verification.

The sketch follows Dahlgaard, Knudsen and Thorup (2017). Documents with identical shingle sets are
deduplicated first. The rest are verified in two passes. The first compares each document with its
band leaders, which connects even a very large cluster in linear time. The second compares documents
that share a leader but are still in different connected components.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.components import connected_components, relabel_components
from barloom.llm.kernels import (
    GOLDEN_GAMMA,
    to_list_array,
    map_slices,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from barloom.llm.staging import broadcast_if_small, settle
from barloom.llm.tiles import (
    Tile,
    plan_leader_comparisons,
    map_tiles,
    build_neighbourhoods,
    plan_cross_group_comparisons,
)
from barloom.llm.words import Words, hash_word_spans
from barloom.operators.graphs import find_local_roots

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 44
_BLOCK_SHINGLES = 1 << 18


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The false negative rate for two sets with Jaccard similarity s is approximately
    ``(1 - s ** band_rows) ** bands``: by default 5 in a million at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    block_rows: int = 512
    """Approximate number of documents per comparison block within a neighbourhood."""


def find_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster ``documents`` (doc_id, text), returning doc_id, n_shingles, component_id, kept and n_rows per id.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Two documents are connected if the
    Jaccard similarity of their full shingle sets, compared as 64-bit hashes, meets the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.

    A text shorter than the shingle size forms a single shingle. Null and blank texts have no shingles
    and never match. Rows with the same id are treated as one document and counted in ``n_rows``.
    Rows with a null id and extra columns are ignored. Empty input returns an empty result.
    """

    def sketch_batch(batch: pa.RecordBatch):
        shingles, offsets = build_shingle_sets(batch["text"], config.shingle_words)
        sketches = compute_sketches(shingles, offsets, config.bands * config.band_rows)
        bin_hashes = mix64(
            sketches + np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
        )
        buckets = (
            bin_hashes.reshape(-1, config.bands, config.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
        checksums = np.diff(lengths_to_offsets(shingles.view(np.int64))[offsets])
        bucket_lists = to_list_array(
            np.arange(batch.num_rows + 1) * config.bands, buckets.ravel()
        )
        return (
            batch["doc_id"],
            np.diff(offsets),
            checksums,
            buckets.sum(axis=1),
            bucket_lists,
        )

    texts = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    schema = "doc_id long, n_shingles long, set_sum long, sketch_sum long, buckets array<long>"
    signatures = settle(map_slices(texts, "text", sketch_batch, schema))
    dedup_keys = ["n_shingles", "set_sum", "sketch_sum"]
    distinct_sets = signatures.filter("n_shingles > 0").groupBy(*dedup_keys)
    distinct_sets = settle(
        distinct_sets.agg(
            F.min("doc_id").alias("id"), F.first("buckets").alias("buckets")
        )
    )

    members = build_neighbourhoods(
        distinct_sets.selectExpr("id", "explode(buckets) AS bucket")
    )
    weight_expr = (
        f"greatest(1 / {config.block_rows}, n_shingles / {_BLOCK_SHINGLES}) AS weight"
    )
    members = settle(
        members.join(
            distinct_sets.selectExpr("id", "id AS component_id", weight_expr), "id"
        )
    )
    candidate_ids = broadcast_if_small(members.select("id").distinct())
    candidate_texts = settle(
        texts.withColumnRenamed("doc_id", "id").join(candidate_ids, "id", "left_semi")
    )

    components = signatures.join(
        distinct_sets.drop("buckets"), dedup_keys, "left"
    ).groupBy("doc_id")
    components = components.agg(
        F.max("n_shingles").alias("n_shingles"),
        F.min(F.coalesce("id", "doc_id")).alias("component_id"),
        F.count("*").alias("n_rows"),
    )
    leader_components = _find_verified_components(
        plan_leader_comparisons(members), candidate_texts, config
    )
    components = relabel_components(components, leader_components)
    unresolved = plan_cross_group_comparisons(
        settle(relabel_components(members.filter("id != leader"), leader_components)),
        "component_id",
    )
    if unresolved.count():
        components = relabel_components(
            components, _find_verified_components(unresolved, candidate_texts, config)
        )
    return components.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id = component_id AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Rows with a null id are retained."""
    duplicates = settle(
        find_near_duplicates(documents, config)
        .filter("NOT kept OR n_rows > 1")
        .select("doc_id", "kept")
    )
    deduplicated = documents.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.count():
        deduplicated = deduplicated.union(
            documents.join(
                broadcast_if_small(repeated_ids), "doc_id", "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduplicated


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array, with per-text offsets."""
    words = Words.of(texts)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    hashes = hash_word_spans(
        words.hashes(),
        concat_ranges(words.offsets[:-1], counts),
        np.repeat(widths, counts),
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, dtype=bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets]


def compute_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a sketch of ``n_bins`` bins per set. The fraction of matching bins estimates Jaccard similarity.

    Each round assigns every element a bin and a hash value; a bin keeps the minimum from the earliest
    round that hits it. A set is skipped once its bins are full, which takes one round for a large set. The
    first ``n_bins`` rounds pick bins by hash; the next ``n_bins`` fill one bin each, so none stays empty.
    """
    sketches = np.full((len(offsets) - 1, n_bins), _EMPTY_BIN, np.uint64)
    lengths = np.diff(offsets)
    active_sets = np.flatnonzero(lengths)
    bin_offsets = offsets_to_parent_indices(offsets) * n_bins
    for round_index in range(2 * n_bins):
        if not len(active_sets):
            break
        hashes = mix64(elements + (round_index + 1) * GOLDEN_GAMMA % (1 << 64))
        bins = (
            ((hashes >> _VALUE_BITS) * n_bins >> (64 - _VALUE_BITS)).view(np.int64)
            if round_index < n_bins
            else round_index - n_bins
        )
        np.minimum.at(
            sketches.reshape(-1),
            bin_offsets + bins,
            hashes & ((1 << _VALUE_BITS) - 1) | round_index << _VALUE_BITS,
        )
        has_empty_bins = sketches[active_sets].max(axis=1) == _EMPTY_BIN
        if not has_empty_bins.all():
            element_mask = np.repeat(has_empty_bins, lengths[active_sets])
            active_sets = active_sets[has_empty_bins]
            elements = elements[element_mask]
            bin_offsets = bin_offsets[element_mask]
    return sketches


def _find_verified_components(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    threshold = Fraction(config.threshold).limit_denominator(1_000_000)

    def find_spanning_edges(tile: Tile):
        shingles, offsets = build_shingle_sets(tile.rows["text"], config.shingle_words)
        intersection = tile.overlaps(offsets_to_parent_indices(offsets), shingles)
        sizes = np.diff(offsets)
        union = sizes[tile.left, None] + sizes[tile.right] - intersection
        is_match = (intersection > 0) & (
            intersection * threshold.denominator >= union * threshold.numerator
        )
        labels = tile["component_id"]
        roots = labels[find_local_roots(len(labels), *tile.pairs(is_match))]
        return labels[labels != roots], roots[labels != roots]

    return connected_components(
        map_tiles(members, texts, find_spanning_edges, "a long, b long")
    )
