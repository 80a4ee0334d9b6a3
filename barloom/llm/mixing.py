"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size token blocks.

Blocks are apportioned twice: to sources by target, then to each source's shards by size. A shard
is a few thousand documents in seeded order, concatenated into a circular token sequence, so even
a source that dominates the corpus is sampled in small, independent pieces. Only aggregate rows,
one per source or shard, are ever gathered into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.staging import broadcast_if_small, settle

# Reduce the block size until the smallest target spans this many blocks, to bound each source's rounding error.
_MIN_BLOCKS = 256


def round_robin_weights(*weights: float) -> Column:
    """Assign weights to sources round-robin, in code point order of source name with nulls last."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(weights)
    return F.lit([float(weight) for weight in weights])[weight_index]


def plan_mix(
    documents: DataFrame,
    weight: Column,
    token_fraction: float = 1.0,
    max_repeats: int = 3,
    block_tokens: int = 256,
    shard_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Plan which tokens to sample from ``documents`` (doc_id, source, size), and how many times.

    The token budget is ``token_fraction`` of all tokens, split across sources by ``weight``, an expression
    over ``source`` and ``source_size``. Each target is capped at ``max_repeats`` times the source size,
    and the excess is redistributed by weight. Each shard then takes its quota of consecutive
    blocks from a seeded starting block, which splits at most two of its documents.

    Returns one row per input row: doc_id, source, size, source_size, target, ``spans`` (the sampled
    token ranges), ``taken`` (their total length) and ``copies`` (the spans, rounded to whole documents).

    A null source is treated as a separate source. Null or negative sizes and weights count as 0. Duplicate
    rows and null ids are treated like any other row. Tied quotients go to the source or shard that sorts first.
    Extra columns are ignored, empty input returns an empty result, and partitioning never affects the result.
    """
    doc_sizes = settle(
        documents.selectExpr(
            "doc_id", "source", "greatest(CAST(size AS long), 0) AS size"
        )
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / shard_rows).alias("shards"),
    )
    sources = _with_token_targets(
        sources.withColumn("weight", F.greatest(weight, F.lit(0.0))),
        token_fraction,
        max_repeats,
    )
    max_block_expr = f"floor(min(nullif(target, 0)) OVER () / {_MIN_BLOCKS})"
    sources = sources.withColumn(
        "block", F.expr(f"greatest(1, least({block_tokens}, {max_block_expr}))")
    )
    sources = sources.withColumn(
        "all_blocks", F.expr("CAST(round(sum(target) OVER () / block) AS long)")
    )
    sources = settle(
        apportion(sources, "source", "target", "all_blocks").withColumnRenamed(
            "seats", "source_blocks"
        )
    )

    sharded_docs = _null_safe_join(
        doc_sizes, sources.select("source", "shards"), "source"
    )
    sharded_docs = sharded_docs.withColumn(
        "shard", F.expr(f"pmod(xxhash64({seed}, doc_id), shards)")
    ).drop("shards")
    shards = _null_safe_join(
        sharded_docs.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")),
        sources,
        "source",
    )
    shards = apportion(
        shards, "shard", "shard_size", "source_blocks", within=["source"]
    ).selectExpr(
        *("source", "shard", "source_size", "target", "shard_size"),
        f"block * pmod(xxhash64({seed}, source, shard), greatest(1, shard_size DIV block)) AS first",
        f"least(seats * block, {max_repeats} * shard_size) AS length",
    )

    shard_window = f"PARTITION BY source, shard ORDER BY xxhash64(doc_id, {seed}), doc_id, size ROWS UNBOUNDED PRECEDING"
    doc_offsets = sharded_docs.withColumn(
        "position", F.expr(f"sum(size) OVER ({shard_window}) - size")
    )
    spans_expr = f"""filter(
        transform(sequence(0, {max_repeats}), lap -> struct(
            greatest(first - lap * shard_size - position, 0) AS start,
            least(first + length - lap * shard_size - position, size) AS end)),
        span -> span.start < span.end)"""
    doc_spans = _null_safe_join(doc_offsets, shards, "source", "shard").withColumn(
        "spans", F.expr(spans_expr)
    )
    return doc_spans.selectExpr(
        *("doc_id", "source", "size", "source_size", "target", "spans"),
        "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start) AS taken",
        "size(filter(spans, span -> span.start <= size DIV 2 AND size DIV 2 < span.end)) AS copies",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate whole rows of ``documents`` according to ``plan``. Rows with the same id split its copies evenly."""
    copies = (
        plan.groupBy("doc_id")
        .agg(F.round(F.avg("copies")).cast("int").alias("copies"))
        .filter("copies > 0")
    )
    rows = _null_safe_join(
        documents.select("doc_id", F.struct("*").alias("row")),
        broadcast_if_small(copies),
        "doc_id",
    )
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def apportion(
    parties: DataFrame,
    key_col: str,
    votes: str,
    total_seats_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``seats``, allocating ``total_seats_col`` among parties by the highest quotients votes / (2 * seats + 1).

    Rounding with a slightly high divisor allocates all but about one seat per party, so only the
    quotients for the remaining seats need ranking, regardless of the total.
    """
    group_window = Window.partitionBy(*within)
    vote_share = F.coalesce(
        F.try_divide(votes, F.sum(votes).over(group_window)), F.lit(0.0)
    )
    margin = F.count("*").over(group_window) / 2 + 1
    seat_bounds = parties.withColumns(
        {
            "sure": F.greatest(
                F.floor(vote_share * (F.col(total_seats_col) - margin) + 0.5), F.lit(0)
            ),
            "most": F.floor(vote_share * (F.col(total_seats_col) + margin) + 0.5),
        }
    )
    seat_bounds = seat_bounds.withColumn(
        "vacant", F.col(total_seats_col) - F.sum("sure").over(group_window)
    )
    candidate_seats = seat_bounds.withColumn(
        "held", F.explode(F.sequence("sure", "most"))
    )
    quotient_window = group_window.orderBy(
        F.desc(F.col(votes) / (2 * F.col("held") + 1)), F.asc_nulls_last(key_col)
    )
    ranked_seats = candidate_seats.withColumn(
        "won", F.row_number().over(quotient_window) <= F.col("vacant")
    )
    return ranked_seats.groupBy(*parties.columns).agg(
        (F.min("sure") + F.count_if("won")).alias("seats")
    )


def _with_token_targets(
    sources: DataFrame, token_fraction: float, max_repeats: int
) -> DataFrame:
    """Add token targets by water-filling: cap the most constrained sources to maximise tokens per unit of weight."""
    capped_tokens = "(sum(cap) OVER (ORDER BY try_divide(cap, weight), source ROWS UNBOUNDED PRECEDING) - cap)"
    uncapped_weight = "sum(weight) OVER (ORDER BY try_divide(cap, weight) DESC, source DESC ROWS UNBOUNDED PRECEDING)"
    tokens_per_weight = f"try_divide({token_fraction}D * sum(source_size) OVER () - {capped_tokens}, {uncapped_weight})"
    return (
        sources.withColumn(
            "cap", F.expr(f"IF(weight > 0, {max_repeats} * source_size, 0)")
        )
        .withColumn("level", F.expr(tokens_per_weight))
        .withColumn(
            "target", F.expr("least(CAST(cap AS double), weight * max(level) OVER ())")
        )
        .drop("cap", "level", "weight")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on ``keys`` using null-safe equality."""
    key_aliases = {key: f"other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions).drop(
        *key_aliases.values()
    )
