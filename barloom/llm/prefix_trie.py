"""Build a prefix trie over conversation turns and compute the tokens saved by prefix sharing.

Conversations are sorted by their turns, making each subtree a contiguous range, and split into *shards*
of bounded size. This avoids skew: a common system prompt, or a million duplicates of one conversation,
is spread across many shards.

Each shard encodes its partial trie as balanced parentheses. A node's closing parenthesis delimits its
subtree, rank queries count its leaves, and prefix sums give its conversation count and token savings.
Only *spine* nodes, those on the paths to a shard's first and last conversation, can span multiple
shards. They are merged in a final step.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.kernels import (
    Batches,
    to_list_array,
    flatten_strings,
    map_batches,
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from barloom.llm.parentheses import BalancedParentheses
from barloom.llm.staging import broadcast_if_small, settle

NODE_KEYS = ["conv_id", "depth"]

_TURN_BYTES = 16
_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SHARD_SCHEMA = f"""shard long, conv_id long, depth long, parent_conv_id long, {' long, '.join(_COUNT_COLUMNS)} long,
    tokens long, is_last boolean, spine binary, parent_spine binary, conv_ids array<long>"""
_ROWS_PER_BATCH = 4096


class Trie(NamedTuple):
    """A trie of conversation prefixes. Each node is keyed by its ``depth`` and the minimum conv_id in its subtree."""

    nodes: DataFrame
    """One row per node: parent_conv_id, n_children, and the subtree totals n_convs, n_leaves and saved_tokens."""
    endings: DataFrame
    """The ``conv_ids`` that end at each node, sorted ascending and split across rows of bounded size."""


def turn_order() -> list[Column]:
    """Return the sort keys for a conversation's rows: turn (nulls first), then role and text."""
    return [F.col("turn"), *(F.coalesce(name, F.lit("")) for name in ("role", "text"))]


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: str = "length(text)",
    shard_turns: int = 1 << 15,
) -> Trie:
    """Build the prefix trie of ``turns`` (conv_id, turn, role, text), with an empty root at depth 0.

    ``tokens`` is a SQL expression for a turn's token count. Each node saves its last turn's tokens for all
    but one of its conversations. ``conversations`` (conv_id) optionally adds conversations that have no turns.

    A null role or text is treated as empty. Every row counts as a turn, including duplicates, ordered by
    ``turn_order``. Extra columns and rows with a null conv_id are ignored. With no conversations, the trie
    has no nodes, not even a root. After grouping by conversation, each turn takes 20 bytes regardless of length.
    """
    steps = turns.withColumns(
        {name: F.coalesce(name, F.lit("")) for name in ("role", "text")}
    )
    digest_expr = f"unhex(left(sha2(concat(length(role), ':', role, text), 256), {2 * _TURN_BYTES}))"
    # Only rows with a duplicate (conv_id, turn) need their text shuffled, as a tiebreaker.
    ties = (
        steps.groupBy("conv_id", "turn")
        .count()
        .filter("count > 1")
        .selectExpr("conv_id AS tied", "turn AS at")
    )
    steps = steps.selectExpr(
        "conv_id", "turn", "role", "text", f"int(coalesce({tokens}, 0)) AS tokens"
    )
    join_condition = F.expr("conv_id = tied AND turn <=> at")
    ties = broadcast_if_small(ties)
    tie_rank = F.expr(
        "row_number() OVER (PARTITION BY conv_id, turn ORDER BY role, text)"
    )
    steps = (
        steps.join(ties, join_condition, "anti")
        .withColumn("tie", F.lit(0))
        .union(steps.join(ties, join_condition, "semi").withColumn("tie", tie_rank))
    )
    steps = steps.selectExpr(
        "conv_id", f"struct(turn, tie, {digest_expr} AS digest, tokens) AS step"
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    paths = (
        steps.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.expr("sort_array(collect_list(step)) AS steps"))
    )
    path_expr = "unhex(array_join(transform(steps.digest, digest -> hex(digest)), ''))"
    paths = paths.selectExpr(
        "bigint(conv_id) AS conv_id", f"{path_expr} AS path", "steps.tokens"
    )

    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    sorted_paths = sorted_paths.withColumn("place", F.monotonically_increasing_id())
    return _merge_shards(
        settle(
            map_slices(
                sorted_paths,
                "path",
                _build_shard_trie,
                _SHARD_SCHEMA,
                shard_turns * _TURN_BYTES,
            )
        )
    )


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the ascending, comma-separated conv_ids ending at each."""

    def iter_node_digests(batches: Batches) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for node_key, node_rows in groupby(rows, itemgetter(0, 1)):
            digest = hashlib.sha256()
            for index, (*_, ids) in enumerate(node_rows):
                digest.update(f",{ids}".encode() if index else ids.encode())
            yield *node_key, digest.hexdigest()

    def iter_digest_batches(batches: Batches) -> Iterator[list]:
        return (
            list(zip(*chunk))
            for chunk in batched(iter_node_digests(batches), _ROWS_PER_BATCH)
        )

    # SHA-256 cannot be partially aggregated, so stream each node's rows through it in order.
    endings = trie.endings.repartition(*NODE_KEYS).sortWithinPartitions(
        *NODE_KEYS, F.col("conv_ids")[0]
    )
    endings = endings.selectExpr(
        *NODE_KEYS, "array_join(CAST(conv_ids AS array<string>), ',')"
    )
    digests = map_batches(
        endings, iter_digest_batches, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, NODE_KEYS, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _build_shard_trie(rows: pa.RecordBatch):
    """Build the trie for one shard of sorted conversations and return its nodes in preorder."""
    (data, offsets), conv_ids = (
        flatten_strings(rows["path"]),
        rows["conv_id"].to_numpy(),
    )
    offsets = offsets // _TURN_BYTES
    lengths = np.diff(offsets)
    lcp_lengths = _common_prefix_lengths(data.reshape(-1, _TURN_BYTES), offsets)

    # Each conversation opens one node per turn after its longest common prefix (LCP) with the previous
    # conversation, and closes one per turn after its LCP with the next.
    n_opened = lengths - lcp_lengths
    n_closed = lengths - np.append(lcp_lengths[1:], 0)
    is_open = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_opened, n_closed]).ravel(),
    )
    is_open = np.concatenate([[True], is_open, [False]])
    tree = BalancedParentheses(is_open)
    opens = np.flatnonzero(is_open)
    closes = tree.find_close(opens)
    depths = tree.excess(opens) - 1
    nodes = np.arange(len(opens))
    subtree_ends = tree.rank_open(closes)

    level_order = np.sort(depths * len(nodes) + nodes)
    parents = level_order[
        np.searchsorted(level_order, (depths[1:] - 1) * len(nodes) + nodes[1:]) - 1
    ] % len(nodes)
    tokens = np.append(
        0,
        rows["tokens"]
        .flatten()
        .to_numpy()[concat_ranges(offsets[:-1] + lcp_lengths, n_opened)],
    )
    conv_offsets = lengths_to_offsets(
        np.bincount(np.cumsum(n_opened), minlength=len(nodes))
    )
    n_convs = conv_offsets[subtree_ends] - conv_offsets[nodes]
    min_conv_ids = np.minimum.reduceat(
        np.append(conv_ids, 0),
        np.column_stack([conv_offsets[nodes], conv_offsets[subtree_ends]]).ravel(),
    )[::2]
    cum_savings = lengths_to_offsets((n_convs - 1) * tokens)
    n_leaves = tree.rank_leaf(closes) - tree.rank_leaf(opens)

    spine_keys = np.full(len(nodes), None)
    spine_keys[: lengths[0] + 1] = _compute_prefix_keys(rows["path"][0].as_py())
    spine_keys[subtree_ends == len(nodes)] = _compute_prefix_keys(
        rows["path"][-1].as_py()
    )
    spine_keys = pa.array(spine_keys, pa.binary())
    parent_indices = pa.array(np.append(0, parents), mask=nodes == 0)
    return (
        *(
            np.full(len(nodes), rows["place"][0].as_py()),
            min_conv_ids,
            depths,
            pa.array(min_conv_ids).take(parent_indices),
        ),
        *(
            n_convs,
            np.bincount(parents, minlength=len(nodes)),
            n_leaves,
            cum_savings[subtree_ends] - cum_savings[nodes],
        ),
        *(
            tokens,
            nodes == nodes[-1],
            spine_keys,
            spine_keys.take(parent_indices),
            to_list_array(conv_offsets, conv_ids),
        ),
    )


def _common_prefix_lengths(turn_digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the number of leading turns each conversation shares with the previous one."""
    lengths = np.diff(offsets)
    lcp_lengths = np.minimum(lengths, np.append(0, lengths[:-1]))
    path_indices = offsets_to_parent_indices(lengths_to_offsets(lcp_lengths))
    turn_indices = concat_ranges(offsets[:-1], lcp_lengths)
    is_mismatch = (
        turn_digests[turn_indices]
        != turn_digests[turn_indices - lengths[path_indices - 1]]
    ).any(axis=1)
    np.minimum.at(
        lcp_lengths,
        path_indices[is_mismatch],
        (turn_indices - offsets[path_indices])[is_mismatch],
    )
    return lcp_lengths


def _compute_prefix_keys(path: bytes) -> np.ndarray:
    """Compute a shard-independent hash key for each node on ``path``, starting at the root."""
    keys = [b""]
    for start in range(0, len(path), _TURN_BYTES):
        keys.append(
            hashlib.sha256(keys[-1] + path[start : start + _TURN_BYTES]).digest()[
                :_TURN_BYTES
            ]
        )
    return np.array(keys, object)


def _merge_shards(shards: DataFrame) -> Trie:
    """Aggregate the spine nodes across shards and resolve parent_conv_id for their children."""
    partials = shards.filter("spine IS NOT NULL")
    interior_nodes = shards.filter("spine IS NULL")
    shard_ranges = partials.groupBy("spine").agg(
        *map(F.expr, ("min(conv_id) name", "min(shard) first", "max(shard) last"))
    )
    partials = settle(
        partials.join(broadcast_if_small(shard_ranges), "spine").withColumn(
            "conv_id", F.col("name")
        )
    )

    # A node already seen in an earlier shard is not counted again as a child, and also saves its tokens for
    # its first conversation in this shard. A shard's last node is not counted as a leaf if it continues in the next.
    shard_window = "OVER (PARTITION BY shard)"
    descendants_window = "OVER (PARTITION BY shard ORDER BY depth DESC)"
    in_prev_shard = "shard > first"
    in_next_shard = "shard < last"
    corrected = partials.selectExpr(
        *(*NODE_KEYS, "shard", "parent_spine", "n_convs"),
        f"n_children - int({in_prev_shard} AND depth < max(IF({in_prev_shard}, depth, 0)) {shard_window}) AS n_children",
        f"n_leaves - int({in_next_shard} AND any({in_next_shard} AND is_last) {shard_window}) AS n_leaves",
        f"saved_tokens + IF({in_prev_shard}, sum(IF({in_prev_shard}, tokens, 0)) {descendants_window}, 0) AS saved_tokens",
    )
    sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    spine_nodes = corrected.groupBy(*NODE_KEYS, "parent_spine").agg(
        F.min("shard").alias("shard"), *sum_exprs
    )

    # The root's fan-out is unbounded, so include the shard in the parent join key to avoid skew.
    parent_lookup = broadcast_if_small(
        partials.selectExpr("shard", "spine AS parent_spine", "name")
    )
    spine_children = spine_nodes.unionByName(
        interior_nodes.filter("parent_spine IS NOT NULL").select(*spine_nodes.columns)
    )
    spine_children = spine_children.join(
        parent_lookup, ["shard", "parent_spine"]
    ).selectExpr(*NODE_KEYS, "name AS parent_conv_id", *_COUNT_COLUMNS)
    nodes = (
        interior_nodes.filter("parent_spine IS NULL")
        .select(*spine_children.columns)
        .union(spine_children)
    )
    root = spine_nodes.filter("depth = 0").select(*NODE_KEYS, *_COUNT_COLUMNS)
    endings = interior_nodes.select(*NODE_KEYS, "conv_ids").union(
        partials.select(*NODE_KEYS, "conv_ids")
    )
    return Trie(
        nodes.unionByName(root, allowMissingColumns=True),
        endings.filter("size(conv_ids) > 0"),
    )
