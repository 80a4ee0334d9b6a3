"""Checkpoints that survive executor loss, and broadcast joins that avoid shuffling long texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.session import materialize

BROADCAST_BYTES_CONF = "spark.barloom.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 48 << 20
_ROW_BYTES = 16
_FIELD_BYTES = 8


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage and immediately clean up the upstream shuffle files.

    Aggregates are also checkpointed before being joined back on a potentially skewed key, because
    adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    """
    # A new DataFrame has its own query plan, so the cleanup does not affect other consumers' shuffles.
    rows = rows.select("*")
    checkpointed_df = materialize(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of numeric and string columns and add a hint for joining it to a text table.

    It is broadcast if its estimated size is at most ``spark.barloom.broadcastBytes``. Otherwise, a
    sort-merge join shuffles both sides. The result is the same either way.
    """
    rows = settle(rows)
    byte_lengths = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    )
    estimated_bytes = (
        rows.agg(
            F.sum(
                sum(byte_lengths, F.lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns)))
            )
        ).first()[0]
        or 0
    )
    return (
        F.broadcast(rows)
        if estimated_bytes <= get_broadcast_threshold(rows.sparkSession)
        else rows.hint("merge")
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))
