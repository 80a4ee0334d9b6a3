"""Build and verify a dataset's Merkle manifest: a root hash over all rows, with an inclusion proof per row.

Each source has a Merkle tree over its rows, and a top-level tree combines the per-source roots (*subroots*).
Trees are built tier by tier in *tiles* (subtrees of bounded size), so a large source is spread across all
tasks. Each tile then receives its Merkle path to the root, so it can prove and verify its rows independently.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.kernels import Batches, map_batches
from barloom.llm.midstates import MidstateTree, Step, compute_root
from barloom.llm.staging import broadcast_if_small, settle
from barloom.session import get_shuffle_partitions
from barloom.sinks.folders import Folder
from barloom.sinks.output import Output

_MANIFEST_DIR = "manifest"
_ROOT_METADATA_FILE = "root.json"
_TILE_KEYS = ["tree", "tile"]
_PATH_TYPE = "array<struct<left string, right string>>"
# Map each source to a non-null tree key that preserves its sort order, nulls first.
_SOURCE_TO_TREE_EXPR = "coalesce(concat('+', source), '')"
_TREE_TO_SOURCE_EXPR = "IF(tree = '', NULL, substr(tree, 2))"


@dataclass(frozen=True)
class MerkleLayout:
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    """Columns included in the leaf hash."""
    arity: int = 3
    tile_height: int = 6
    """Number of tree levels per tile. Does not affect any digest."""

    def __post_init__(self):
        if self.arity < 2 or self.tile_height < 1:
            raise ValueError(
                "A parent needs room for two children, and a tile at least one level"
            )

    @property
    def tile_width(self) -> int:
        return self.arity**self.tile_height

    def leaf(self) -> Column:
        """Hash the fields with SHA-256, encoding each as "<UTF-8 byte length>:<value>", or "-" if null."""
        values = (F.col(name).cast("string") for name in self.fields)
        encoded = (
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        )
        return F.sha2(F.concat(*encoded), 256)

    def tile(self, digests: Sequence[str], width: int) -> MidstateTree:
        """Build one tile of a tier with ``width`` nodes. If the tier has several tiles, each must be full height."""
        height = self.tile_height if width > self.tile_width else 0
        return MidstateTree([digest.encode() for digest in digests], self.arity, height)


@dataclass(frozen=True)
class Manifest:
    root: str | None
    """Root hash, or None for an empty dataset."""
    layout: MerkleLayout
    entries: DataFrame
    """One row per dataset row: doc_id, ``tree``, ``position`` within the tree and ``leaf`` hash."""
    tiles: DataFrame
    """One row per leaf tile: its tree's ``width`` and ``subroot``, and its path to the root (``above``)."""

    def save(self, output: Output) -> None:
        def write(folder: Folder) -> None:
            self.entries.write.parquet((folder / "entries").path)
            self.tiles.write.parquet((folder / "tiles").path)
            folder.write_text(
                _ROOT_METADATA_FILE,
                json.dumps({"root": self.root, "layout": asdict(self.layout)}),
            )

        output.publish(_MANIFEST_DIR, write)

    @classmethod
    def load(cls, output: Output) -> "Manifest":
        folder = output.current(_MANIFEST_DIR)
        metadata = json.loads(folder.read_text(_ROOT_METADATA_FILE))
        tables = (
            output.spark.read.parquet((folder / name).path)
            for name in ("entries", "tiles")
        )
        return cls(metadata["root"], MerkleLayout(**metadata["layout"]), *tables)


def build_manifest(
    documents: DataFrame, layout: MerkleLayout = MerkleLayout()
) -> Manifest:
    """Build a manifest for ``documents`` (doc_id, source and the layout's fields), hashing texts in full.

    Within a source, leaves are sorted by doc_id (nulls first), then digest; duplicate rows get separate
    leaves. Sources are sorted by UTF-8 bytes, nulls first. A single node is its own subroot or root.
    Null and empty values hash differently, and other columns are ignored.
    """
    leaves = documents.select(
        F.expr(f"{_SOURCE_TO_TREE_EXPR} AS tree"),
        "doc_id",
        layout.leaf().alias("digest"),
    )
    leaves = _with_positions(settle(leaves), "doc_id", "digest")
    tiers = _build_tiers(leaves, layout)
    subroots = _with_positions(
        _get_tree_roots(tiers, layout).selectExpr(
            "'' AS tree", "tree AS source", "digest"
        ),
        "source",
    )
    top_tiers = _build_tiers(subroots, layout)
    root_df = _get_tree_roots(top_tiers, layout)

    top_tiles = _with_tile_paths(
        top_tiers,
        root_df.selectExpr("tree", f"CAST(array() AS {_PATH_TYPE}) AS above"),
        layout,
    )
    sources = subroots.join(
        _compute_node_paths(top_tiles, layout), ["tree", "position"]
    )
    sources = settle(sources.selectExpr("source AS tree", "digest AS subroot", "above"))
    tiles = _with_tile_paths(tiers, sources.drop("subroot"), layout).join(
        broadcast_if_small(sources.drop("above")), "tree"
    )
    entries = leaves.selectExpr("doc_id", "tree", "position", "digest AS leaf")
    root = root_df.agg(F.max("digest")).first()[0]
    return Manifest(
        root, layout, entries, tiles.select(*_TILE_KEYS, "width", "subroot", "above")
    )


def audit_dataset(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Verify ``documents`` against the manifest, returning one row per manifest entry.

    Each row has doc_id, source, leaf, subroot, root and ``proof`` (the left and right siblings at each
    level, from the leaf up). ``folded_root`` is the root recomputed from the document and its proof, and
    ``verified`` is true if it matches root. For duplicate ids, a row matching the leaf hash is preferred,
    falling back to the smallest digest. If the id is missing from ``documents``, ``folded_root`` is null.
    """
    layout = manifest.layout
    actual_digests = settle(
        documents.select(
            F.col("doc_id").alias("id"), layout.leaf().alias("intact")
        ).distinct()
    )
    min_digests = settle(
        actual_digests.groupBy("id").agg(F.min("intact").alias("other"))
    )
    entries = manifest.entries.join(
        actual_digests, F.expr("doc_id <=> id AND leaf = intact"), "left"
    ).drop("id")
    entries = entries.join(min_digests, F.expr("doc_id <=> id"), "left")
    entry_expr = "struct(position, doc_id, leaf, coalesce(intact, other) AS found)"
    entries = entries.selectExpr(
        "tree", f"position DIV {layout.tile_width} AS tile", f"{entry_expr} AS entry"
    )
    # Proof verification is CPU-heavy relative to the data size, so these partitions must not be coalesced.
    tiles = entries.repartition(
        get_shuffle_partitions(documents.sparkSession), *_TILE_KEYS
    ).groupBy(_TILE_KEYS)
    tiles = tiles.agg(F.expr("sort_array(collect_list(entry)) AS entries")).join(
        manifest.tiles, _TILE_KEYS
    )
    id_type = manifest.entries.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, tree string, leaf string, subroot string, proof {_PATH_TYPE}, folded_root string"
    results = map_batches(tiles, partial(_verify_tiles, layout), schema)
    return results.withColumn("root", F.lit(manifest.root).cast("string")).selectExpr(
        *(
            "doc_id",
            f"{_TREE_TO_SOURCE_EXPR} AS source",
            "leaf",
            "subroot",
            "root",
            "proof",
            "folded_root",
        ),
        "(folded_root = root) IS TRUE AS verified",
    )


def find_unlisted_documents(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Return the doc_id of each row whose hash is not in the manifest, i.e. modified or added rows."""
    leaves = documents.select("doc_id", manifest.layout.leaf().alias("leaf"))
    return leaves.join(manifest.entries.select("leaf"), "leaf", "anti").select("doc_id")


def _with_positions(nodes: DataFrame, *sort_cols: str) -> DataFrame:
    """Add each node's ``position`` in its tree and the tree's ``width``, using row counts per range partition."""
    ordered = nodes.repartitionByRange("tree", *sort_cols).sortWithinPartitions(
        "tree", *sort_cols
    )
    ordered = settle(
        ordered.withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    ranges = ordered.groupBy("tree", "range").agg(
        F.min("serial").alias("first"), F.count("*").alias("nodes")
    )
    ranges = ranges.selectExpr(
        *("tree", "range", "sum(nodes) OVER (PARTITION BY tree) AS width"),
        "sum(nodes) OVER (PARTITION BY tree ORDER BY range) - nodes - first AS shift",
    )
    joined = ordered.join(broadcast_if_small(ranges), ["tree", "range"])
    return joined.selectExpr(*nodes.columns, "serial + shift AS position", "width")


def _build_tiers(nodes: DataFrame, layout: MerkleLayout) -> list[DataFrame]:
    """Build tiers of tiles bottom-up from indexed nodes, until each tree is reduced to a single tile."""

    def add_tile_roots(batches: Batches):
        for batch in batches:
            trees = map(
                layout.tile,
                (digests.as_py() for digests in batch["digests"]),
                batch["width"].to_pylist(),
            )
            yield *batch.columns, [tree.top for tree in trees]

    tile_width, tiers = layout.tile_width, []
    while not tiers or not nodes.isEmpty():
        tiles = nodes.groupBy(
            "tree", F.expr(f"position DIV {tile_width} AS tile"), "width"
        )
        tiles = tiles.agg(
            F.expr(
                "sort_array(collect_list(struct(position, digest))).digest AS digests"
            )
        )
        schema = (
            "tree string, tile long, width long, digests array<string>, digest string"
        )
        tiers.append(settle(map_batches(tiles, add_tile_roots, schema)))
        nodes = tiers[-1].filter(f"width > {tile_width}")
        nodes = nodes.selectExpr(
            "tree",
            "tile AS position",
            f"(width + {tile_width - 1}) DIV {tile_width} AS width",
            "digest",
        )
    return tiers


def _get_tree_roots(tiers: list[DataFrame], layout: MerkleLayout) -> DataFrame:
    return (
        reduce(DataFrame.union, tiers)
        .filter(f"width <= {layout.tile_width}")
        .select("tree", "digest")
    )


def _with_tile_paths(
    tiers: list[DataFrame], tree_paths: DataFrame, layout: MerkleLayout
) -> DataFrame:
    """Add the path to the root (``above``) to each bottom-tier tile, extending its tree's path in ``tree_paths``."""
    bottom_tier, *upper_tiers = tiers
    tiles = bottom_tier.filter(f"width <= {layout.tile_width}").join(tree_paths, "tree")
    if upper_tiers:
        paths = _compute_node_paths(
            _with_tile_paths(upper_tiers, tree_paths, layout), layout
        ).withColumnRenamed("position", "tile")
        tiles = tiles.unionByName(bottom_tier.join(paths, _TILE_KEYS))
    return tiles


def _compute_node_paths(tiles: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Return the path to the root (``above``) for each node in ``tiles``, keyed by tree and position."""

    def build_paths(batches: Batches):
        for tile in _iter_tiles(batches):
            tree, nodes = layout.tile(tile["digests"], tile["width"]), range(
                len(tile["digests"])
            )
            tile_path, offset = (
                _proof_to_steps(tile["above"]),
                tile["tile"] * layout.tile_width,
            )
            proofs = [_get_siblings(tree.path(node) + tile_path) for node in nodes]
            yield [tile["tree"]] * len(nodes), [offset + node for node in nodes], proofs

    return map_batches(
        tiles, build_paths, f"tree string, position long, above {_PATH_TYPE}"
    )


def _verify_tiles(layout: MerkleLayout, batches: Batches):
    for tile in _iter_tiles(batches):
        _, ids, leaves, actual_digests = zip(
            *(entry.values() for entry in tile["entries"])
        )
        tree, tile_path = layout.tile(leaves, tile["width"]), _proof_to_steps(
            tile["above"]
        )
        paths = [tree.path(index) + tile_path for index in range(len(leaves))]
        roots = [
            digest and compute_root(digest.encode(), path)
            for digest, path in zip(actual_digests, paths)
        ]
        yield ids, [tile["tree"]] * len(ids), leaves, [tile["subroot"]] * len(
            ids
        ), list(map(_get_siblings, paths)), roots


def _iter_tiles(batches: Batches):
    return (tile.as_py() for batch in batches for tile in batch.to_struct_array())


def _proof_to_steps(proof: list[dict]) -> list[Step]:
    return [
        Step.between(step["left"].encode(), step["right"].encode()) for step in proof
    ]


def _get_siblings(path: list[Step]) -> list[tuple[bytes, bytes]]:
    return [step[1:] for step in path]
