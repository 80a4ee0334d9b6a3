"""Parse and serialize reputation files: JSON of the form ``{"regime": {"expert": weight}}``."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.relational import aggregate_by


def parse_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file, regime and expert. A file without weights yields one row of nulls.

    Spark's JSON map parsing cannot skip a regime whose value is not an object, so this small
    table is parsed on the executors with a Python UDF.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_matrix(matrix_json: str | None) -> list[tuple] | None:
        try:
            matrix = json.loads(
                matrix_json or "", parse_int=float, parse_constant=reject_constant
            )
        except (ValueError, RecursionError):
            return None
        if not isinstance(matrix, dict):
            return None
        # JSON strings can contain unpaired surrogates, which cannot be encoded as UTF-8.
        return [
            (regime.encode(errors="replace"), expert.encode(errors="replace"), weight)
            for regime, experts in matrix.items()
            if isinstance(experts, dict)
            for expert, weight in experts.items()
            if isinstance(weight, float)
        ]

    @F.arrow_udf("array<struct<regime string, experto_id string, weight double>>")
    def parse_weights(matrices: pa.Array) -> pa.Array:
        entry_type = pa.struct(
            {"regime": pa.string(), "experto_id": pa.string(), "weight": pa.float64()}
        )
        return pa.array(
            list(map(parse_matrix, matrices.to_pylist())), pa.list_(entry_type)
        )

    parsed_df = files_df.withColumn("weights", parse_weights("matrix_json"))
    return parsed_df.selectExpr(
        "version_id",
        "saved_at",
        "weights IS NOT NULL AS readable",
        "inline_outer(weights)",
    )


def format_files(weights_df: DataFrame) -> DataFrame:
    """Serialize weights to one JSON document per version_id and saved_at. Inverse of ``parse_files``."""
    version_keys = ("version_id", "saved_at")
    regimes_df = aggregate_by(
        weights_df,
        (*version_keys, "regime"),
        experts=_sorted_map("experto_id", "weight"),
    )
    return aggregate_by(
        regimes_df,
        version_keys,
        matrix_json=f"to_json({_sorted_map('regime', 'experts')})",
    )


def _sorted_map(key: str, value: str) -> str:
    comparator = f"(a, b) -> CASE WHEN a.{key} < b.{key} THEN -1 WHEN a.{key} > b.{key} THEN 1 ELSE 0 END"
    return f"map_from_entries(array_sort(collect_list(struct({key}, {value})), {comparator}))"
