"""Detect near-duplicate embeddings with spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a unit vector that accepts vectors whose cosine similarity with it exceeds the cap
threshold, so similar vectors tend to pass the same filters. The filters are the codewords of a random
product code, so list decoding finds the few that a vector passes without scanning potentially trillions.

Vectors within half the threshold angle of a common centre are all linked to each other. Links in such a
*core* are counted without pairwise comparison, so even a huge group of near-duplicates takes linear time.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.components import connected_components, relabel_components
from barloom.llm.kernels import (
    Batches,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    share,
)
from barloom.llm.staging import settle
from barloom.llm.tiles import (
    Tile,
    plan_leader_comparisons,
    map_tiles,
    build_neighbourhoods,
    plan_cross_group_comparisons,
)
from barloom.llm.vectors import to_matrix, count_by_dimension, get_valid_vectors
from barloom.operators.graphs import find_local_roots
from barloom.session import get_shuffle_partitions

_NUM_SUBCODES = 3
_MIN_SUBCODE_LENGTH = 16
_FILTERS_PER_VECTOR = 4
# On average, one in this many filters that a vector passes also accepts an unrelated vector.
_SPARSITY = 32
_CALIBRATION_PAIRS = 4096
_SCORES_PER_BATCH = 1 << 19
_EPSILON = 1e-9


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes. A codeword concatenates one of ``size`` random directions from each of three subspaces."""

    length: int
    size: int
    height: float
    codes: int
    seed: int

    @classmethod
    def design(
        cls,
        dim: int,
        num_vectors: int,
        threshold: float,
        miss_rate: float,
        seed: int = 0,
    ) -> "CapFilters":
        """Build filters that keep buckets small for ``num_vectors`` and meet ``miss_rate`` for pairs at the threshold.

        Each code is randomly rotated, so a pair's collision probability depends only on its angle.
        That probability is estimated from random pairs, so no input data is needed.
        """
        size = max(
            16,
            math.ceil(
                (num_vectors * _FILTERS_PER_VECTOR * _SPARSITY) ** (1 / _NUM_SUBCODES)
            ),
        )
        code_dim = _code_length(dim)
        trial = cls(
            code_dim,
            size,
            _cap_cosine_threshold(code_dim, _FILTERS_PER_VECTOR / size**_NUM_SUBCODES),
            1,
            seed,
        )
        anchors, noise = (
            _l2_normalize(sample)
            for sample in np.random.default_rng(seed).normal(
                size=(2, _CALIBRATION_PAIRS, code_dim)
            )
        )
        orthogonal = _l2_normalize(
            noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
        )
        neighbours = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        hits = [
            set(zip(*trial.passed(vectors, trial.code(0))))
            for vectors in (anchors, neighbours)
        ]
        collision_prob = (len({pair for pair, _ in hits[0] & hits[1]}) + 1) / (
            _CALIBRATION_PAIRS + 2
        )
        return replace(
            trial,
            length=dim,
            codes=math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)),
        )

    def code(self, code_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Generate one code's rotation matrix and per-subspace directions, scaled so that codewords have unit norm."""
        rng = np.random.default_rng([self.seed, code_idx])
        code_dim = _code_length(self.length)
        rotation = np.linalg.qr(rng.normal(size=(code_dim, self.length)))[0].T
        directions = rng.normal(
            size=(_NUM_SUBCODES, code_dim // _NUM_SUBCODES, self.size)
        )
        directions /= np.linalg.norm(directions, axis=1, keepdims=True) * math.sqrt(
            _NUM_SUBCODES
        )
        return rotation.astype(np.float32), directions.astype(np.float32)

    def passed(
        self, unit_vectors: np.ndarray, code: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode unit vectors, returning the row and codeword indices of all scores of at least ``height``."""
        batch_size = max(1, _SCORES_PER_BATCH // (_NUM_SUBCODES * self.size))
        decoded = [
            self._decode(unit_vectors[start : start + batch_size], start, *code)
            for start in range(0, len(unit_vectors), batch_size)
        ]
        return tuple(np.concatenate(column) for column in zip(*decoded))

    def _decode(
        self,
        unit_vectors: np.ndarray,
        row_offset: int,
        rotation: np.ndarray,
        directions: np.ndarray,
    ):
        """Extend codewords one subcode at a time, pruning prefixes whose score can no longer reach ``height``."""
        scores = (unit_vectors.astype(np.float32) @ rotation).reshape(
            len(unit_vectors), _NUM_SUBCODES, -1
        ).transpose(1, 0, 2) @ directions
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.height
        rows = np.flatnonzero(slack >= 0)
        codewords = np.zeros(len(rows), np.int64)
        remaining_slack = slack[rows]
        for subcode_scores, subcode_max in zip(scores, max_scores):
            candidate_rows, candidates = np.nonzero(
                subcode_scores >= (subcode_max - slack)[:, None]
            )
            counts = np.bincount(candidate_rows, minlength=len(unit_vectors))
            prefix_idx = np.repeat(np.arange(len(rows)), counts[rows])
            rows, candidates = (
                rows[prefix_idx],
                candidates[
                    concat_ranges(lengths_to_offsets(counts)[rows], counts[rows])
                ],
            )
            codewords = codewords[prefix_idx] * self.size + candidates
            remaining_slack = (
                remaining_slack[prefix_idx]
                - subcode_max[rows]
                + subcode_scores[rows, candidates]
            )
            rows = rows[remaining_slack >= 0]
            codewords = codewords[remaining_slack >= 0]
            remaining_slack = remaining_slack[remaining_slack >= 0]
        return rows + row_offset, codewords


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-5,
    block_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding), returning vec_id, n_links, component_id and kept for each id.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``. A pair
    exactly at the threshold is missed with probability ``miss_rate``, and closer pairs far less often.
    ``n_links`` counts direct links, ``component_id`` is the smallest id in the connected component, and
    that vector is marked ``kept``. Identical vectors are deduplicated before the search, and links are
    counted in tiles with block size ``block_rows``, without materializing the full edge list.

    Each embedding dimension is searched separately. Null, zero and non-finite vectors have no links.
    Rows with the same id count once. Rows with a null id and extra columns are ignored, and empty
    input returns an empty result.
    """
    valid_df = settle(get_valid_vectors(vectors))
    filters = [
        CapFilters.design(*dim_and_count, threshold, miss_rate, seed)
        for dim_and_count in count_by_dimension(valid_df).items()
    ]
    distinct_df = valid_df.groupBy("embedding")
    distinct_df = distinct_df.agg(
        F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies")
    )
    distinct_df = settle(
        distinct_df.repartition(get_shuffle_partitions(vectors.sparkSession), "id")
    )

    buckets_df = settle(_assign_buckets(distinct_df, filters))
    members_df = build_neighbourhoods(
        buckets_df.selectExpr("id", "explode(buckets) AS bucket")
    )
    members_df = settle(members_df.withColumn("weight", F.lit(1 / block_rows)))
    core_members_df = map_tiles(
        plan_leader_comparisons(members_df),
        distinct_df,
        partial(_find_core_members, threshold=threshold),
        "id long, core long",
    )
    assigned_df = distinct_df.join(
        core_members_df.groupBy("id").agg(F.min("core").alias("core")), "id", "left"
    )
    assigned_df = settle(assigned_df.withColumn("core", F.coalesce("core", "id")))

    items_df = assigned_df.drop("core").join(
        members_df.groupBy("id").agg(F.collect_list("leader").alias("leaders")), "id"
    )
    cross_core_df = plan_cross_group_comparisons(
        settle(members_df.join(assigned_df.select("id", "core"), "id")), "core"
    )
    links_df = settle(
        map_tiles(
            cross_core_df,
            items_df,
            partial(_find_links, threshold=threshold),
            "id long, links long, a long, b long",
        )
    )

    core_sizes_df = settle(
        assigned_df.groupBy("core").agg(F.sum("copies").alias("core_size"))
    )
    linked_df = assigned_df.join(core_sizes_df, "core").join(
        links_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    linked_df = linked_df.selectExpr(
        "embedding",
        "core AS component_id",
        "core_size - 1 + coalesce(links, 0) AS n_links",
    )
    # A core is identified by its centre's id, and that centre may itself belong to a core with a smaller id.
    centre_edges_df = assigned_df.join(
        core_sizes_df.selectExpr("core AS id"), "id", "left_semi"
    ).selectExpr("id AS a", "core AS b")
    linked_df = relabel_components(
        linked_df.filter("n_links > 0"),
        connected_components(links_df.select("a", "b").union(centre_edges_df)),
    )
    all_ids_df = vectors.select("vec_id").filter("vec_id IS NOT NULL").distinct()
    return all_ids_df.join(
        valid_df.join(linked_df, "embedding"), "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id = coalesce(component_id, vec_id) AS kept",
    )


def _assign_buckets(vectors: DataFrame, filter_sets: list[CapFilters]) -> DataFrame:
    """Return the bucket ids for each vector. Vectors of different dimensions never share a bucket."""
    codes = share(
        vectors.sparkSession,
        [list(map(filters.code, range(filters.codes))) for filters in filter_sets],
    )
    group_by_dim = {filters.length: group for group, filters in enumerate(filter_sets)}

    def compute_buckets(batch: pa.RecordBatch, group: int):
        filters = filter_sets[group]
        unit_vectors = _l2_normalize(to_matrix(batch["embedding"]))
        rows, codewords_by_code = zip(
            *(filters.passed(unit_vectors, code) for code in codes.value[group])
        )
        buckets = np.concatenate(
            [
                codewords * filters.codes + code_idx
                for code_idx, codewords in enumerate(codewords_by_code)
            ]
        )
        rows = np.concatenate(rows)
        buckets = buckets * len(group_by_dim) + group
        return batch["id"], to_list_array(
            lengths_to_offsets(np.bincount(rows, minlength=len(unit_vectors))),
            buckets[np.argsort(rows)],
        )

    def kernel(batches: Batches):
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                yield compute_buckets(batch.filter(dims == dim), group_by_dim[dim])

    return map_batches(
        vectors.select("id", "embedding"), kernel, "id long, buckets array<long>"
    )


def _find_core_members(tile: Tile, threshold: float):
    """Return the members within half the threshold angle of their leader, which is the tile's first row."""
    unit_vectors = _l2_normalize(to_matrix(tile.rows["embedding"]))
    in_core = (
        unit_vectors @ unit_vectors[0] >= math.sqrt((1 + threshold) / 2) + _EPSILON
    )
    return (tile["id"][in_core], tile["leader"][in_core]) if in_core[1:].any() else None


def _find_links(tile: Tile, threshold: float):
    """Return each vector's cross-core link count in this tile and an edge between two connected cores.

    Each pair is counted only under its smallest common leader, to avoid double counting.
    """
    unit_vectors = _l2_normalize(to_matrix(tile.rows["embedding"]))
    cores = tile["core"]
    is_linked = (unit_vectors[tile.left] @ unit_vectors[tile.right].T >= threshold) & (
        cores[tile.left, None] != cores[tile.right]
    )
    if not len(tile.pairs(is_linked)[0]):
        return None
    parent_indices = tile.rows["leaders"].value_parent_indices().to_numpy()
    leaders = tile.rows["leaders"].flatten().to_numpy()
    is_earlier = leaders < tile["leader"][0]
    src, dst = tile.pairs(
        is_linked
        & (tile.overlaps(parent_indices[is_earlier], leaders[is_earlier]) == 0)
    )
    ids, copies = tile["id"], tile["copies"]
    link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    columns = (
        ids,
        link_counts.astype(np.int64),
        cores,
        cores[find_local_roots(len(ids), src, dst)],
    )
    return tuple(column[link_counts > 0] for column in columns)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _code_length(dim: int) -> int:
    return _NUM_SUBCODES * max(_MIN_SUBCODE_LENGTH, math.ceil(dim / _NUM_SUBCODES))


def _cap_cosine_threshold(dim: int, area_fraction: float) -> float:
    """Return the cosine threshold of a spherical cap that covers ``area_fraction`` of the unit sphere."""
    cosines = np.linspace(1, -1, 200_001)
    cumulative_area = np.cumsum((1 - cosines**2) ** ((dim - 3) / 2))
    return float(
        cosines[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )
