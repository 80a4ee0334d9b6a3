"""Find exact and near-duplicate passages across documents and remove the later occurrences.

1. Join each seed (a short word n-gram) to the first document that contains it. This yields candidates,
   or *leads*: ranges in a document and in an earlier one that share collinear seeds.
2. Compare the words around each candidate in full. Chain the exact matches with gap costs, align the
   texts between consecutive matches in each chain, and remove spans that meet the minimum identity.
3. Parts of a passage may first occur in different documents, so look up any remaining text made of earlier
   fragments again with longer keys: n-grams of the minimum passage length, and junctions of two fragments.

Each key is matched only to the first document that contains it, so a passage or footer in a million
documents costs a linear, not quadratic, number of comparisons. No n-gram of the minimum passage
length remains intact in two documents.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, compress, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.chaining import (
    Alignment,
    Match,
    align_chain,
    chain_matches,
    find_maximal_matches,
    candidate_word_mask,
    drop_periodic_matches,
)
from barloom.llm.kernels import (
    Batches,
    flatten_strings,
    map_batches,
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    make_text_udf,
)
from barloom.llm.seeds import (
    JUNCTION,
    LEAD,
    POSITION_BITS,
    SEGMENT_WORDS,
    SOLID,
    PassageDedupConfig,
    merge_segment_ranges,
    find_seed_hints,
)
from barloom.llm.staging import broadcast_if_small, settle
from barloom.llm.words import Words, hash_word_spans
from barloom.session import get_shuffle_partitions

_RANGE = ["doc_id", "start", "end"]
_SOURCE_RANGE = ["source_id", "source_start", "source_end"]
_PASSAGE_FIELDS = "doc_id long, start int, end int, source_start int, source_end int, edits int, source_id long"
_HASH_BYTES = 4
_ROWS_PER_BATCH = 4096


def find_repeated_passages(
    documents: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return the passages in ``documents`` (doc_id, text) that also occur in a document with a smaller id.

    Each row holds doc_id, the word range ``start`` to ``end`` (exclusive), the range ``source_start`` to
    ``source_end`` in ``source_id``, and the number of word ``edits`` between the two. Passages may
    overlap, and very long ones are split across rows. Texts are tokenized on ASCII whitespace, and
    matching is case-insensitive for ASCII letters only.

    Null, empty and short texts have no passages, and repeats within one document do not count.
    Rows with the same id are treated as one document. Rows with a null id and extra columns are
    ignored, and empty input returns an empty result.
    """
    texts_df = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    hints_df = settle(find_seed_hints(texts_df, repeats))
    candidates_df, solid_ranges_df, junctions_df = (
        hints_df.filter(f"kind = {kind}") for kind in (LEAD, SOLID, JUNCTION)
    )
    doc_ids_expr = f"explode(array(doc_id, IF(kind = {LEAD}, source_id, doc_id)))"
    words_df = _hash_document_words(
        texts_df, hints_df.filter(f"kind != {JUNCTION}").selectExpr(doc_ids_expr)
    )
    passages_df = _compare(candidates_df, words_df, None, repeats)

    cuts_df = passages_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("cuts")
    )
    candidates_df = _find_additional_candidates(
        solid_ranges_df, junctions_df, words_df, cuts_df, repeats
    )
    if candidates_df.isEmpty():
        return passages_df
    words_df = _hash_document_words(
        texts_df, candidates_df.selectExpr("explode(array(doc_id, source_id))")
    )
    return passages_df.union(_compare(candidates_df, words_df, cuts_df, repeats))


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove ``passages`` from the texts in ``documents``, preserving every row and column.

    The remaining segments are joined with a newline if the removed span contained one, and otherwise
    with a space. Texts without passages, including nulls, are unchanged. Adds or replaces the columns
    ``removed_words`` and ``passages``, which lists the removed passages.
    """
    sorted_passages = F.array_sort(
        F.collect_list(F.struct(*passages.drop("doc_id").columns))
    ).alias("passages")
    doc_passages_df = passages.groupBy("doc_id").agg(sorted_passages)
    affected_ids_df = broadcast_if_small(passages.select("doc_id").distinct())
    base_df = documents.drop("removed_words", "passages")
    removed_words_expr = """aggregate(passages, struct(0L AS words, 0 AS reached),
        (so_far, next) -> struct(
            so_far.words + greatest(next.end - greatest(next.start, so_far.reached), 0) AS words,
            greatest(next.end, so_far.reached) AS reached)).words"""
    cleaned_df = base_df.join(affected_ids_df, "doc_id", "left_semi").join(
        doc_passages_df, "doc_id"
    )
    cleaned_df = cleaned_df.withColumns(
        {
            "text": make_text_udf(_remove_spans, "string")("text", "passages"),
            "removed_words": F.expr(removed_words_expr),
        }
    )
    default_columns = {
        "passages": F.array().cast(doc_passages_df.schema["passages"].dataType),
        "removed_words": F.expr("0L"),
    }
    return (
        base_df.join(affected_ids_df, "doc_id", "left_anti")
        .withColumns(default_columns)
        .unionByName(cleaned_df)
    )


def _hash_document_words(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the word hashes of each document in ``ids``, packed into a binary ``words`` column."""

    def hash_words(rows: pa.RecordBatch):
        words = Words.of(rows["text"])
        hashes = words.hashes().astype(np.uint32)
        return rows["doc_id"], [
            hashes[start:end].tobytes() for start, end in pairwise(words.offsets)
        ]

    selected_df = texts.join(
        broadcast_if_small(ids.toDF("doc_id").distinct()), "doc_id", "left_semi"
    )
    words_df = map_slices(selected_df, "text", hash_words, "doc_id long, words binary")
    return settle(words_df.groupBy("doc_id").agg(F.max("words").alias("words")))


def _excerpt_expr(start: str, end: str) -> str:
    return f"substring(words, {_HASH_BYTES} * {start} + 1, {_HASH_BYTES} * ({end} - {start})) AS words"


def _find_additional_candidates(
    solid_ranges: DataFrame,
    junctions: DataFrame,
    words: DataFrame,
    cuts: DataFrame,
    repeats: PassageDedupConfig,
) -> DataFrame:
    """Pair each n-gram and junction with the first document containing it, ignoring fully removed occurrences."""

    def drop_removed_ranges(hints: DataFrame) -> DataFrame:
        is_removed = "exists(cuts, cut -> cut.start <= start AND cut.end >= end)"
        return (
            hints.select(*_RANGE, "key")
            .join(cuts, "doc_id", "left")
            .filter(f"{is_removed} IS NOT TRUE")
        )

    ngrams_df = (
        drop_removed_ranges(solid_ranges)
        .join(words, "doc_id")
        .selectExpr("doc_id", "start", "cuts", _excerpt_expr("start", "end"))
    )
    ngrams_df = map_slices(
        ngrams_df,
        "words",
        partial(_hash_uncut_runs, repeats),
        "doc_id long, start int, end int, key long",
    )
    keyed_df = settle(ngrams_df.union(drop_removed_ranges(junctions).drop("cuts")))
    first_seen_df = keyed_df.groupBy("key").agg(
        F.min(F.struct(_RANGE)).alias("first"), F.max("doc_id").alias("last_id")
    )
    first_seen_df = (
        first_seen_df.filter("last_id > first.doc_id")
        .select("key", "first.*")
        .toDF("key", *_SOURCE_RANGE)
    )
    candidates_df = keyed_df.join(settle(first_seen_df), "key").filter(
        "source_id < doc_id"
    )
    segment_keys = (
        F.expr(f"{name} DIV {SEGMENT_WORDS}") for name in ("start", "source_start")
    )
    start_cols, end_cols = ([name, f"source_{name}"] for name in ("start", "end"))
    bounds = *(F.min(name).alias(name) for name in start_cols), *(
        F.max(name).alias(name) for name in end_cols
    )
    return settle(
        candidates_df.groupBy("doc_id", "source_id", *segment_keys)
        .agg(*bounds)
        .select(*_RANGE, *_SOURCE_RANGE)
    )


def _hash_uncut_runs(repeats: PassageDedupConfig, rows: pa.RecordBatch):
    """Hash every n-gram of length ``min_words`` in the given ranges that has at least one retained word."""
    data, offsets = flatten_strings(rows["words"])
    words = data.view(np.uint32).astype(np.uint64)
    offsets = offsets // _HASH_BYTES
    keep_mask = np.ones(len(words), dtype=bool)
    range_starts = rows["start"].to_numpy()
    for range_mask, range_start, cuts in zip(
        np.split(keep_mask, offsets[1:-1]),
        range_starts.tolist(),
        rows["cuts"].to_pylist(),
    ):
        for cut in cuts or ():
            range_mask[
                max(cut["start"] - range_start, 0) : max(cut["end"] - range_start, 0)
            ] = False
    counts = np.maximum(np.diff(offsets) - repeats.min_words + 1, 0)
    keep_cumsum = lengths_to_offsets(keep_mask)
    starts = concat_ranges(offsets[:-1], counts)
    has_retained_word = keep_cumsum[starts + repeats.min_words] > keep_cumsum[starts]
    starts = starts[has_retained_word]
    row_idx = offsets_to_parent_indices(lengths_to_offsets(counts))[has_retained_word]
    keys = hash_word_spans(words, starts, repeats.min_words).view(np.int64)
    shifts = (range_starts - offsets[:-1])[row_idx] + (row_idx << POSITION_BITS)
    starts, ends, keys = merge_segment_ranges(
        starts + shifts, starts + shifts + repeats.min_words, keys
    )
    row_idx, positions = np.divmod(starts, 1 << POSITION_BITS)
    return (
        rows["doc_id"].take(row_idx),
        positions,
        positions + ends - starts,
        keys.copy(),
    )


def _compare(
    leads: DataFrame,
    words: DataFrame,
    cuts: DataFrame | None,
    repeats: PassageDedupConfig,
) -> DataFrame:
    """Align the candidates in ``leads`` and return the passages not already covered by ``cuts``.

    Rows are sorted so that each document is followed by its source excerpts, earliest source first.
    """
    margin = 2 * repeats.min_words
    sources_df = leads.select(*_RANGE, *_SOURCE_RANGE).join(
        words.withColumnRenamed("doc_id", "source_id"), "source_id"
    )
    sources_df = sources_df.selectExpr(
        "*", f"greatest(source_start - {margin}, 0) AS source_offset"
    ).selectExpr(
        *(
            "doc_id",
            "source_id",
            f"greatest(start - {margin}, 0) AS start",
            f"end + {margin} AS end",
            "source_offset",
        ),
        _excerpt_expr("source_offset", f"source_end + {margin}"),
    )
    targets_df = words.join(leads.select("doc_id"), "doc_id", "left_semi")
    targets_df = (
        targets_df.withColumn("cuts", F.lit(None).cast("array<int>"))
        if cuts is None
        else targets_df.join(cuts, "doc_id", "left")
    )
    combined_df = sources_df.unionByName(targets_df, allowMissingColumns=True)
    # Alignment can be CPU-heavy even on small inputs, so the partitions must not be coalesced.
    combined_df = combined_df.repartition(
        get_shuffle_partitions(combined_df.sparkSession), "doc_id"
    ).sortWithinPartitions(sources_df.columns)
    return settle(
        map_batches(combined_df, partial(_align_batches, repeats), _PASSAGE_FIELDS)
    )


def _align_batches(repeats: PassageDedupConfig, batches: Batches):
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    passages = (
        passage
        for _, group in groupby(rows, itemgetter(0))
        for passage in _align_document(repeats, group)
    )
    for chunk in batched(passages, _ROWS_PER_BATCH):
        yield list(zip(*chunk))


def _align_document(repeats: PassageDedupConfig, rows: Iterable[tuple]):
    """Given a document row followed by its source excerpts, yield each passage that removes additional words."""
    for doc_id, source_id, offset, stop, source_offset, data, cuts in rows:
        words = np.frombuffer(data, np.uint32)
        if source_id is None:
            target_words = words
            keep_mask = np.ones(len(words), dtype=bool)
            for cut in cuts or ():
                keep_mask[cut["start"] : cut["end"]] = False
            continue
        for start, end, *source_range, edits in _cut_source_passages(
            repeats, target_words[offset:stop], words, keep_mask[offset:stop]
        ):
            source_range = (source_offset + position for position in source_range)
            yield doc_id, offset + start, offset + end, *source_range, edits, source_id


def _cut_source_passages(
    repeats: PassageDedupConfig,
    words: np.ndarray,
    source: np.ndarray,
    uncut: np.ndarray,
) -> Iterator[Alignment]:
    """Yield the passages that remove additional words, clearing them in the ``uncut`` mask in place.

    Periodic matches are tried in a second pass, only if the other matches produced a passage.
    """
    matches = (
        _find_candidate_matches(repeats, words, source, uncut) if uncut.any() else []
    )
    if (
        sum(match.length - repeats.seed_words + 1 for match in matches)
        < repeats.least_seeds
    ):
        return
    align_matches = partial(
        _cut_along_chains, repeats, words.tolist(), source.tolist(), uncut
    )
    non_periodic = drop_periodic_matches(matches)
    passages = list(align_matches(non_periodic))
    yield from passages
    if passages and len(non_periodic) < len(matches) and uncut.any():
        yield from align_matches(matches)


def _cut_along_chains(
    repeats: PassageDedupConfig,
    words: list,
    source: list,
    uncut: np.ndarray,
    matches: list,
) -> Iterator[Alignment]:
    """Align each match chain that contains a retained word, yielding new passages and updating ``uncut`` in place."""
    cover, matches = _prune_redundant_matches(repeats, matches, uncut)
    for chain in sorted(chain_matches(matches), key=cover.isdisjoint):
        if any(uncut[match.start : match.end].any() for match in chain):
            for passage in align_chain(
                words, source, chain, repeats.min_identity, repeats.min_words
            ):
                if uncut[passage.start : passage.end].any():
                    uncut[passage.start : passage.end] = False
                    yield passage


def _find_candidate_matches(
    repeats: PassageDedupConfig,
    words: np.ndarray,
    source: np.ndarray,
    uncut: np.ndarray,
) -> list[Match]:
    """Return the exact matches that could belong to a passage, or an empty list if no retained word could."""
    if len(words) >= repeats.min_words and words.tobytes() == source.tobytes():
        return [Match(0, 0, len(words))]
    target_mask = candidate_word_mask(
        words, source, repeats.min_identity, repeats.min_words
    )
    if not (target_mask & uncut).any():
        return []
    source_mask = candidate_word_mask(
        source, words, repeats.min_identity, repeats.min_words
    )
    matches = (
        find_maximal_matches(words, source, repeats.seed_words)
        if source_mask.any()
        else []
    )
    target_mask, source_mask = target_mask.tobytes(), source_mask.tobytes()
    return [
        match
        for match in matches
        if 1 in target_mask[match.start : match.end]
        and 1 in source_mask[match.source_start : match.source_end]
    ]


def _prune_redundant_matches(
    repeats: PassageDedupConfig, matches: list[Match], uncut: np.ndarray
) -> tuple[set[Match], list[Match]]:
    """Build a greedy set cover of the retained words from matches of at least ``min_words`` words.

    Returns the cover and the pruned match list: the cover plus any matches near an uncovered word.
    Without pruning, periodic text matches its source at every offset, and each match removes just one more word.
    """
    if len(matches) == 1:
        return set(), matches
    (starts, _, lengths), uncovered, cover = np.array(matches).T, uncut.copy(), []
    while True:
        uncovered_cumsum = lengths_to_offsets(uncovered)
        gains = (uncovered_cumsum[starts + lengths] - uncovered_cumsum[starts]) * (
            lengths >= repeats.min_words
        )
        if not gains.any():
            break
        cover.append(matches[gains.argmax()])
        uncovered[cover[-1].start : cover[-1].end] = False
    margin = int(repeats.min_words / repeats.min_identity)
    is_near_uncovered = (
        uncovered_cumsum[np.minimum(starts + lengths + margin, len(uncovered))]
        > uncovered_cumsum[np.maximum(starts - margin, 0)]
    )
    return set(cover), list({*cover, *compress(matches, is_near_uncovered)})


def _remove_spans(texts: pa.Array, passages: pa.Array) -> pa.Array:
    words, results = Words.of(texts), []
    for index, (text, doc_passages) in enumerate(
        zip(texts.cast(pa.large_binary()).to_pylist(), passages.to_pylist())
    ):
        doc_slice = slice(*words.offsets[index : index + 2])
        starts, ends = (
            bounds[doc_slice] - words.text_starts[index]
            for bounds in (words.starts, words.ends)
        )
        keep_mask = np.ones(len(starts), dtype=bool)
        for passage in doc_passages:
            keep_mask[passage["start"] : passage["end"]] = False
        segments, prev_end = [], 0
        for start_word, end_word in (
            np.flatnonzero(np.diff(keep_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            start = starts[start_word] if start_word else 0
            end = ends[end_word - 1] if end_word < len(ends) else len(text)
            if segments:
                segments.append(b"\n" if b"\n" in text[prev_end:start] else b" ")
            segments.append(text[start:end])
            prev_end = end
        results.append(b"".join(segments))
    return pa.array(results, pa.string())
