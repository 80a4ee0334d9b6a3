"""Synthetic texts and small tables for the corpus tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<float>"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "id leader bucket block shard seed position first start end score kept component_id n_links n_shingles copies "
    "weight target taken row passages removed_words source_id is_toxic toxic content payload token_ids rank main_text"
).split()


class Corpus:
    """A folder of corpus tables, readable without Spark."""

    def __init__(self, folder: Path):
        self.folder, self.path = folder, str(folder)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def sql(self, query: str) -> list[dict]:
        connection = duckdb.connect()
        for name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns named to collide with the operators' own."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in _CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_columns)


def random_words(rng: random.Random, length: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidental n-gram overlap between texts."""
    return [
        f"{rng.choice(('w', 'wört', 'a-rather-long-word'))}{rng.randrange(50_000)}"
        for _ in range(length)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return words


def smallest_reachable(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in node_ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
