"""Convenience wrappers for DataFrame operations that take SQL expression strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. Each expression may reference new columns defined before it."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def select_columns(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the named expressions."""
    return rows.selectExpr(*kept, *_alias_expressions(columns))


def with_columns_evaluated_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns through a generator so Spark does not re-evaluate them in downstream filters."""
    return rows.selectExpr(
        "*", f"inline(array(struct({', '.join(_alias_expressions(columns))})))"
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    return rows.groupBy(*keys).agg(*map(F.expr, _alias_expressions(aggregates)))


def newest(
    rows: DataFrame,
    keys: Sequence[str],
    version: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the columns of the row with the highest ``version``.

    Rows with the same key and version must be identical. Using an aggregate removes duplicates
    before the shuffle, no matter how many a key has.
    """
    if columns is None:
        columns = [name for name in rows.columns if name not in keys]
    return aggregate_by(
        rows, keys, **{name: f"max_by({name}, {version})" for name in columns}
    )


def get_first_and_last_rows(
    rows: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Return the rows with the lowest and highest ``order`` per key, or a single row if the two values are equal."""
    row_struct = (
        f"struct({', '.join(name for name in rows.columns if name not in keys)})"
    )
    first_last_df = aggregate_by(
        rows,
        keys,
        head=f"min_by({row_struct}, {order})",
        tail=f"max_by({row_struct}, {order})",
    )
    return first_last_df.selectExpr(
        *keys,
        f"inline(IF(head.{order} = tail.{order}, array(head), array(head, tail)))",
    )


def top(rows: DataFrame, keys: Sequence[str], order: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with their 1-based rank in ``place``.

    For limits up to 1,000, Spark applies the limit both before and after the shuffle.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    return with_columns(rows, place=rank_expr).filter(f"place <= {limit}")


def union_by_name(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df


def _alias_expressions(columns: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in columns.items()]
