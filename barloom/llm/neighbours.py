"""Exact nearest neighbour search by inner product, using a block matrix join on int8-quantized vectors.

Queries are partitioned into blocks and candidates into shards. Each task holds one block in memory
and streams one shard, tile by tile. The int8 matrix product estimates a tile's scores within a known
error, and only pairs that could still enter a query's top-k heap are rescored in double precision.
The error bounds are guaranteed, so the results match a brute-force search.
"""

import heapq
import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.kernels import (
    Batches,
    map_batches,
    offsets_to_parent_indices,
    run_offsets,
)
from barloom.llm.staging import settle
from barloom.llm.vectors import to_matrix, count_by_dimension, get_valid_vectors

_TILE_ROWS = 1024
_RESCORE_BATCH_VALUES = 1 << 20
_QUANTIZATION_MAX = 127
# Tolerance for float32 rounding error when comparing score bounds.
_EPSILON = 1e-5
_MAX_TASKS = 100_000


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_rows: int = 8192,
    shard_rows: int = 262_144,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query: query_id, rank, vec_id and score.

    Both inputs have columns (vec_id, embedding). A query never matches a candidate with the same id.
    Ties go to the smaller id; with fewer than ``k`` candidates, all are returned. Memory per task
    depends only on ``block_rows``, and ``shard_rows`` bounds the work repeated on a task retry.

    Queries are compared only with candidates of the same dimension. Rows with a null id are skipped, as
    are vectors that are null, zero or contain non-finite values. Rows are deduplicated by id. Extra
    columns are ignored, and the result is empty if either input is empty.
    """
    queries = settle(get_valid_vectors(queries))
    candidates = settle(get_valid_vectors(candidates))
    n_queries = count_by_dimension(queries)
    n_candidates = count_by_dimension(candidates)
    spark = candidates.sparkSession
    layouts = []
    n_cells = 0
    for dimension in sorted(n_queries.keys() & n_candidates.keys()):
        n_blocks = math.ceil(n_queries[dimension] / block_rows)
        n_shards = math.ceil(
            max(
                n_candidates[dimension] / shard_rows,
                spark.sparkContext.defaultParallelism / n_blocks,
            )
        )
        layouts.append((dimension, n_blocks, n_shards, n_cells))
        n_cells += n_blocks * n_shards
    columns = list(np.array(layouts, np.int64).reshape(-1, 4).T)
    layout = F.broadcast(
        spark.createDataFrame(
            pa.table(columns, names=["length", "blocks", "shards", "first_cell"])
        )
    )

    def assign_to_grid(
        df: DataFrame, is_query: bool, partition_axis: str, replication_axis: str
    ) -> DataFrame:
        return df.join(layout, F.size("embedding") == F.col("length")).selectExpr(
            *(
                "vec_id",
                "embedding",
                "shards",
                "first_cell",
                f"{int(not is_query)} AS side",
            ),
            f"pmod(xxhash64(vec_id), {partition_axis}s) AS {partition_axis}",
            f"explode(sequence(0L, {replication_axis}s - 1)) AS {replication_axis}",
        )

    grid = assign_to_grid(queries, True, "block", "shard").unionByName(
        assign_to_grid(candidates, False, "shard", "block")
    )
    grid = grid.selectExpr(
        "first_cell + block * shards + shard AS cell", "side", "vec_id", "embedding"
    )
    n_partitions = min(max(n_cells, 1), _MAX_TASKS)
    grid = grid.repartitionById(
        n_partitions, (F.col("cell") % n_partitions).cast("int")
    )
    shard_results = map_batches(
        grid.sortWithinPartitions("cell", "side", "vec_id"),
        partial(_search_cells, k=k),
        "query_id long, scores array<double>, vec_ids array<long>",
    )
    return map_batches(
        shard_results.repartition("query_id").sortWithinPartitions("query_id"),
        partial(_merge_shards, k=k),
        "query_id long, rank int, vec_id long, score double",
    )


@dataclass(frozen=True)
class Quantized:
    """Vectors and their int8 codes. Each unit vector is ``step * code`` plus a residual of norm at most ``error``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Quantized":
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * _QUANTIZATION_MAX
        codes = np.rint(scaled)
        steps = 1 / np.linalg.norm(scaled, axis=1)
        errors = np.linalg.norm(scaled - codes, axis=1) * steps + _EPSILON
        norms = max_abs / (steps * _QUANTIZATION_MAX)
        return cls(
            ids,
            vectors,
            norms,
            codes.astype(np.int8),
            steps.astype(np.float32),
            errors.astype(np.float32),
        )

    def score_bounds(self, other: "Quantized") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner products of these unit vectors with ``other``'s raw vectors."""
        # Floats represent these integer products exactly and, unlike integers, have fast matrix multiplication.
        dtype = (
            np.float32
            if self.codes.shape[1] * _QUANTIZATION_MAX**2 < 1 << 24
            else np.float64
        )
        cosines = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        cosines *= self.steps[:, None]
        cosines *= other.steps
        error_bounds = np.outer(self.errors, 1 + other.errors) + other.errors
        return (cosines - error_bounds) * other.norms, (
            cosines + error_bounds
        ) * other.norms


class _TopKSearch:
    """Tracks the running top-k candidates for one tile of queries, using a min-heap per query."""

    def __init__(self, queries: Quantized, k: int):
        self.queries, self.k = queries, k
        self.heaps = [[] for _ in queries.ids]
        self.floors = np.full(len(queries.ids), -np.inf)

    def offer(self, candidates: Quantized) -> None:
        rows, columns = self._survivors(candidates)
        scores = np.empty(len(rows))
        batch_size = max(1, _RESCORE_BATCH_VALUES // candidates.vectors.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (
                self.queries.vectors[rows[batch]] * candidates.vectors[columns[batch]]
            ).sum(axis=1)

        ids = candidates.ids[columns]
        offsets = run_offsets(rows)
        top_k = np.lexsort((ids, -scores, rows))[
            np.arange(len(rows)) - offsets[offsets_to_parent_indices(offsets)] < self.k
        ]
        for row, score, vec_id in zip(
            rows[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist()
        ):
            heap = self.heaps[row]
            (heapq.heappush if len(heap) < self.k else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
            if len(heap) == self.k:
                self.floors[row] = heap[0][0]

    def found(self) -> tuple:
        ranked = [sorted(heap, reverse=True) for heap in self.heaps]
        scores = [[score for score, _ in entries] for entries in ranked]
        return (
            self.queries.ids,
            scores,
            [[-negated_id for _, negated_id in entries] for entries in ranked],
        )

    def _survivors(self, candidates: Quantized) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) index pairs whose upper bound could still place them in the top ``k``."""
        lower, upper = self.queries.score_bounds(candidates)
        thresholds = self.floors / self.queries.norms
        if np.isinf(thresholds).any() and lower.shape[1] > self.k:
            # Use k + 1 because the top candidates may include the query itself.
            thresholds = np.maximum(
                thresholds, np.partition(lower, -self.k - 1, axis=1)[:, -self.k - 1]
            )
        rows, columns = np.nonzero(upper >= thresholds[:, None])
        non_self_mask = self.queries.ids[rows] != candidates.ids[columns]
        return rows[non_self_mask], columns[non_self_mask]


def _search_cells(batches: Batches, k: int):
    for _, tiles in groupby(_iter_tiles(batches), itemgetter(0)):
        searches = []
        for _, is_candidate_tile, tile in tiles:
            if is_candidate_tile:
                for search in searches:
                    search.offer(tile)
            else:
                searches.append(_TopKSearch(tile, k))
        yield from (search.found() for search in searches)


def _iter_tiles(batches: Batches):
    for batch in batches:
        cells = batch["cell"].to_numpy()
        sides = batch["side"].to_numpy()
        for start, end in pairwise(
            run_offsets(cells, sides, np.arange(batch.num_rows) // _TILE_ROWS)
        ):
            rows: pa.RecordBatch = batch[start:end]
            yield cells[start], sides[start], Quantized.of(
                rows["vec_id"].to_numpy(), to_matrix(rows["embedding"])
            )


def _merge_shards(batches: Batches, k: int):
    def merge_top_k(top_k: list, shard_result: tuple) -> list:
        merged = heapq.merge(
            top_k,
            zip(shard_result[1], shard_result[2]),
            key=lambda entry: (-entry[0], entry[1]),
        )
        return list(islice(merged, k))

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    ranked = (
        (query_id, rank, vec_id, score)
        for query_id, shard_results in groupby(rows, itemgetter(0))
        for rank, (score, vec_id) in enumerate(
            reduce(merge_top_k, shard_results, []), 1
        )
    )
    for chunk in batched(ranked, 8 * _TILE_ROWS):
        yield list(zip(*chunk))
