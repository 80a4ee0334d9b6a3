"""Partition hash buckets into bounded-size tiles to compare candidates without materializing all pairs.

Similar items share many buckets. Merging buckets with the same minimum id (their *leader*) leaves
only a few *neighbourhoods* per item, and any two items that shared a bucket still share a
neighbourhood. Each neighbourhood, however large, is then split into blocks, and a tile holds one or two blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.kernels import Batches, map_batches, rebatch_by_group
from barloom.llm.staging import settle
from barloom.session import get_shuffle_partitions

_TILE_KEYS = ("leader", "low_block", "high_block")
_MAX_MATRIX_CELLS = 1 << 22
_LEADER_BLOCKS = 8


@dataclass(frozen=True)
class Tile:
    """Rows sorted by id, with the ``left`` and ``right`` indices to compare. In a single-block tile, both cover all rows."""

    rows: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy()

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the pairs set in a left-by-right mask, excluding duplicates and self-pairs."""
        rows, columns = np.nonzero(
            np.triu(mask, 1) if self.left[0] == self.right[0] else mask
        )
        return self.left[rows], self.right[columns]

    def overlaps(self, parent_indices: np.ndarray, elements: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of left and right rows, given each row's distinct elements."""
        order = np.argsort(elements)
        parent_indices = parent_indices[order]
        elements = elements[order]
        equals_previous = np.concatenate(
            [[False], elements[1:] == elements[:-1], [False]]
        )[: len(elements) + 1]
        is_shared = equals_previous[:-1] | equals_previous[1:]
        parent_indices = parent_indices[is_shared]
        columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

        counts = np.zeros((len(self.left), len(self.right)), np.int64)
        num_columns = columns.max(initial=-1) + 1
        chunk_size = _MAX_MATRIX_CELLS // self.rows.num_rows
        for start in range(0, num_columns, chunk_size):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            incidence = np.zeros(
                (self.rows.num_rows, min(chunk_size, num_columns - start)), np.float32
            )
            incidence[parent_indices[chunk], columns[chunk] - start] = 1
            counts += (incidence[self.left] @ incidence[self.right].T).astype(np.int64)
        return counts


def build_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Return the distinct (leader, id) pairs for all buckets in ``entries`` (id, bucket) with more than one id."""
    buckets_df = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    return (
        entries.join(settle(buckets_df.filter("leader < last")), "bucket")
        .select("leader", "id")
        .distinct()
    )


def plan_leader_comparisons(members: DataFrame) -> DataFrame:
    """Plan comparisons of members with their leader only. Blocks are small, as each replicates only the leader's row."""
    return members.withColumns(
        {"passive": F.expr("id != leader"), "weight": F.col("weight") * _LEADER_BLOCKS}
    )


def plan_cross_group_comparisons(members: DataFrame, group_col: str) -> DataFrame:
    """Plan comparisons in neighbourhoods that span multiple groups, skipping pairs within the largest group."""
    sizes_by_leader = members.groupBy("leader", group_col).count().groupBy("leader")
    group_stats_df = sizes_by_leader.agg(
        F.expr(f"max_by({group_col}, (count, {group_col})) AS largest"),
        F.count("*").alias("parts"),
    )
    multi_group_df = members.join(settle(group_stats_df.filter("parts > 1")), "leader")
    return settle(
        multi_group_df.selectExpr(*members.columns, f"{group_col} = largest AS passive")
    )


def map_tiles(
    members: DataFrame,
    items: DataFrame,
    kernel: Callable[[Tile], tuple[np.ndarray, ...] | None],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to tiles that cover each pair in a neighbourhood exactly once, unless both are passive.

    ``members`` has leader, id, ``passive`` and ``weight``, the fraction of a block that the member
    occupies. A tile's rows have the columns of ``members`` and of ``items``, which is joined on id.
    The kernel returns the columns of ``schema``, or None for no rows.
    """
    block_count_template = "ceil(coalesce(sum(CAST(least(weight, 1) AS decimal(12, 9))) FILTER (WHERE {}), 0))"
    block_counts_df = members.groupBy("leader").agg(
        F.expr(block_count_template.format("NOT passive"))
        .cast("int")
        .alias("active_blocks"),
        F.expr(block_count_template.format("passive"))
        .cast("int")
        .alias("passive_blocks"),
        F.expr("count_if(NOT passive)").alias("active"),
    )
    replicated_df = members.join(
        settle(block_counts_df.filter("active > 0")), "leader"
    ).selectExpr(
        "*",
        "IF(passive, active_blocks + pmod(hash(id), passive_blocks), pmod(hash(id), active_blocks)) AS block",
        "explode(sequence(0, active_blocks + IF(passive, 0, passive_blocks) - 1)) AS partner",
    )
    tiled_df = replicated_df.filter("block != partner OR active > 1").selectExpr(
        *members.drop("passive", "weight").columns,
        *(
            "block",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        ),
    )

    def apply_kernel(batches: Batches):
        for batch, offsets in rebatch_by_group(batches, _TILE_KEYS):
            is_left, is_right = (
                batch["block"].to_numpy() == batch[key].to_numpy()
                for key in _TILE_KEYS[1:]
            )
            results = []
            for start, end in pairwise(offsets.tolist()):
                left = np.flatnonzero(is_left[start:end])
                right = np.flatnonzero(is_right[start:end])
                if (
                    len(left)
                    and len(right)
                    and (result := kernel(Tile(batch[start:end], left, right)))
                ):
                    results.append(result)
            yield [np.concatenate(column) for column in zip(*results)]

    # Tiles are CPU-heavy relative to their data size, so Spark must not coalesce the partitions.
    partitioned_df = tiled_df.join(items, "id").repartition(
        get_shuffle_partitions(members.sparkSession), *_TILE_KEYS
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*_TILE_KEYS, "id"), apply_kernel, schema
    )
