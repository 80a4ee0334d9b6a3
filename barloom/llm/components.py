"""Cluster duplicates by computing the connected components of duplicate pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.staging import settle
from barloom.operators import graphs


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root id in ``edges_df`` (a, b) to the smallest id in its component, as (id, component_id)."""
    return graphs.connected_components(edges_df, settle)


def relabel_components(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    """Replace each row's ``component_id`` with the component that id belongs to. Unmatched ids are unchanged."""
    mapping_df = components_df.selectExpr(
        "id AS component_id", "component_id AS merged_id"
    )
    joined_df = rows.join(mapping_df, "component_id", "left")
    return joined_df.withColumn(
        "component_id", F.coalesce("merged_id", "component_id")
    ).select(*rows.columns)
