"""Find benchmark items in documents with a prefix-filtered set similarity join.

Items are split into *probes* of at most ``window_words`` words. A probe matches a document window
of the same length if that window contains enough of the probe's shingles.

1. The first pass counts the corpus frequency of each benchmark shingle, to rank shingles by rarity.
2. A window that contains ``needed`` of a probe's ``size`` shingles must contain one of its ``size - needed + 1``
   rarest. Only these *prefix* shingles are joined with their occurrences in the documents.
3. The length filter drops documents with fewer shingles than needed. The positional filter drops candidates
   that have fewer benchmark shingles than needed within window range.
4. Every window around a remaining candidate is verified against the probe, using words rather than hashes.

Full texts are never shuffled: a second pass extracts short excerpts around the prefix shingles, which it
detects with Bloom filters of bounded size. The benchmark can therefore be as large as the corpus.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.kernels import (
    to_list_array,
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from barloom.llm.key_filter import KeyFilter
from barloom.llm.staging import broadcast_if_small, settle
from barloom.llm.words import NON_ALPHANUMERIC_TABLE, Words, hash_word_spans

# The digest distinguishes different texts that share a doc_id.
_DOCUMENT_KEY_EXPR = (
    "named_struct('doc_id', doc_id, 'digest', xxhash64(text)) AS document"
)
_CANDIDATE_FIELDS = {
    "shingle": "long",
    "position": "int",
    "nearby": "int",
    "offset": "int",
    "excerpt": "string",
}
# Each word of an item appears in many probes, so items are processed in small batches.
_ITEM_BATCH_BYTES = 1 << 16


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark item in a document."""

    window_words: int = 10
    """Sliding window size in words. Shorter items are matched as a whole."""
    min_containment: float = 1.0
    """Minimum fraction of a probe's distinct shingles that a window must contain."""
    verbatim: bool = True
    """Whether the window must also equal the probe word for word."""
    shingle_words: int = 3

    def __post_init__(self):
        if (
            not 0 < self.min_containment <= 1
            or not 1 <= self.shingle_words <= self.window_words
        ):
            raise ValueError(
                "min_containment must lie in (0, 1], and a window must hold a shingle"
            )


class ContaminationResult(NamedTuple):
    """Output DataFrames of a contamination search. A ``document`` is a struct of doc_id and a digest of the text."""

    sizes: DataFrame
    """One row per input row, with its document and ``n_words``."""
    matches: DataFrame
    """One row per document, probe and window: word positions ``start`` and ``end`` (exclusive), and ``containment``."""
    items: DataFrame
    """Maps each probe to the item_id of every item that contains it."""


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> ContaminationResult:
    """Search the full texts of ``documents`` (doc_id, text) for the items of ``benchmark`` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters; matching is case-insensitive for ASCII only.
    Null texts have no words, and an item without words never matches. Other columns are ignored.
    """
    items = benchmark.selectExpr("CAST(item_id AS string) AS item_id", "text")
    schema = "item_id string, probe string, length int, width int, shingles array<long>"
    items = settle(
        map_slices(
            items, "text", partial(_build_probes, overlap), schema, _ITEM_BATCH_BYTES
        )
    )
    probes = (
        items.drop("item_id")
        .distinct()
        .withColumn("shingles", F.array_distinct("shingles"))
    )
    probes = probes.selectExpr(
        "*", f"int(ceil({overlap.min_containment!r}BD * size(shingles))) AS needed"
    )
    least_needed = dict(probes.groupBy("width").agg(F.min("needed")).collect())
    shingles = settle(
        probes.selectExpr(
            "*", "size(shingles) AS size", "explode(shingles) AS shingle"
        ).drop("shingles")
    )

    texts = documents.selectExpr(_DOCUMENT_KEY_EXPR, "text")
    benchmark_filter = KeyFilter.of(shingles, "shingle")
    shingle_counts = map_slices(
        texts.select("text"),
        "text",
        partial(_count_shingles, least_needed, benchmark_filter),
        "shingle long, uses long",
    )
    ranked = shingles.join(
        shingle_counts.groupBy("shingle").agg(F.sum("uses").alias("uses")),
        "shingle",
        "left",
    )
    ranked = ranked.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY probe ORDER BY uses NULLS FIRST, shingle) AS rank",
    )
    prefixes = broadcast_if_small(
        ranked.filter("size - rank + 1 >= needed").drop("uses", "size", "rank")
    )

    candidate_kernel = partial(
        _find_candidates,
        overlap,
        least_needed,
        benchmark_filter,
        KeyFilter.of(prefixes, "shingle"),
    )
    candidate_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CANDIDATE_FIELDS.items()
    )
    schema = f"document {texts.schema['document'].dataType.simpleString()}, n_words long, places array<struct<{candidate_schema}>>"
    scanned = settle(map_slices(texts, "text", candidate_kernel, schema))
    candidates = scanned.selectExpr("document", "n_words", "inline(places)").join(
        prefixes, "shingle"
    )
    candidates = candidates.filter("n_words - width + 1 >= needed AND nearby >= needed")
    return ContaminationResult(
        scanned.drop("places"),
        settle(_verify_candidates(candidates, overlap)),
        items.select("probe", "item_id"),
    )


def compute_contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return doc_id, n_words, the contaminated word ``spans``, n_hit and item_ids for each row of ``documents``.

    A word is contaminated if it is in any matching window. ``item_ids`` lists the distinct matching items
    as sorted strings; an item with a null id still matches but is not listed. Duplicate rows and rows with
    a null id each get an output row. An empty benchmark matches nothing, and empty input gives empty output.
    """
    sizes, matches, items = find_benchmark_matches(documents, benchmark, overlap)
    over_clause = "OVER (PARTITION BY document ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    new_span_expr = f"int((start <= max(end) {over_clause.format('1 PRECEDING')}) IS NOT TRUE) AS opens"
    windows = (
        matches.select("document", "start", "end")
        .distinct()
        .selectExpr("*", new_span_expr)
    )
    windows = windows.selectExpr(
        "*", f"sum(opens) {over_clause.format('CURRENT ROW')} AS span"
    )
    spans = windows.groupBy("document", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    hits = spans.groupBy("document").agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS spans"),
        F.expr("sum(end - start) AS n_hit"),
    )
    matched_items = (
        matches.select("document", "probe")
        .distinct()
        .join(broadcast_if_small(items.distinct()), "probe")
    )
    matched_items = matched_items.groupBy("document").agg(
        F.expr("sort_array(collect_set(item_id)) AS item_ids")
    )
    return sizes.join(
        hits.join(matched_items, "document"), "document", "left"
    ).selectExpr(
        *("document.doc_id", "n_words", "coalesce(spans, array()) AS spans"),
        *("coalesce(n_hit, 0) AS n_hit", "coalesce(item_ids, array()) AS item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``documents`` that match no benchmark item, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        find_benchmark_matches(documents, benchmark, overlap)
        .matches.select("document.*")
        .distinct()
    )
    keyed_documents = documents.selectExpr("struct(*) AS row", _DOCUMENT_KEY_EXPR)
    return keyed_documents.join(
        contaminated_keys,
        F.expr("document.doc_id <=> doc_id AND document.digest = digest"),
        "anti",
    ).select("row.*")


def _verify_candidates(candidates: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the windows around each candidate that match its probe. A short text counts as one window."""

    def build_shingles_expr(words_col: str) -> str:
        return f"transform(sequence(1, size({words_col}) - width + 1), at -> array_join(slice({words_col}, at, width), ' '))"

    tokenized = candidates.selectExpr(
        "*", "split(excerpt, ' +') AS words", "split(probe, ' ') AS wanted"
    )
    shingled = tokenized.filter("size(words) >= width").selectExpr(
        "*",
        f"{build_shingles_expr('words')} AS held",
        f"array_distinct({build_shingles_expr('wanted')}) AS sought",
    )
    starts_expr = "sequence(greatest(position + width - length, 0), least(position, int(greatest(n_words - length, 0))))"
    windows = shingled.select(
        "*", F.explode(F.expr(starts_expr)).alias("start")
    ).selectExpr(
        *(
            "document",
            "probe",
            "start",
            "int(least(start + length, n_words)) AS end",
            "needed",
            "size(sought) AS size",
        ),
        "size(array_intersect(sought, slice(held, start - offset + 1, length - width + 1))) AS shared",
        "slice(words, start - offset + 1, length) = wanted AS verbatim",
    )
    matches = windows.filter(
        f"shared >= needed AND (verbatim OR {not overlap.verbatim})"
    )
    return matches.selectExpr(
        "document", "probe", "start", "end", "shared / size AS containment"
    ).distinct()


def _build_probes(overlap: OverlapConfig, items: pa.RecordBatch):
    words = Words.of(items["text"], NON_ALPHANUMERIC_TABLE)
    lengths = np.minimum(words.counts, overlap.window_words)
    probe_counts = (words.counts - lengths + 1) * (lengths > 0)
    item_indices = offsets_to_parent_indices(lengths_to_offsets(probe_counts))
    starts = concat_ranges(words.offsets[:-1], probe_counts)
    lengths = lengths[item_indices]
    widths = np.minimum(lengths, overlap.shingle_words)
    shingle_counts = lengths - widths + 1
    shingles = hash_word_spans(
        words.hashes(),
        concat_ranges(starts, shingle_counts),
        np.repeat(widths, shingle_counts),
    ).view(np.int64)
    probes = [
        b" ".join(text.split())
        for text in _extract_excerpts(words, starts, starts + lengths)
    ]
    return (
        items["item_id"].take(item_indices),
        probes,
        lengths,
        widths,
        to_list_array(lengths_to_offsets(shingle_counts), shingles),
    )


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the shingle starting at each word, including shingles that cross text boundaries."""
    return hash_word_spans(hashes, np.arange(len(hashes) - width + 1), width).view(
        np.int64
    )


def _find_benchmark_shingles(
    words: Words, shingles: np.ndarray, width: int, known: KeyFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and text indices of shingles that pass the benchmark's Bloom filter."""
    positions = np.flatnonzero(known.passes(shingles))
    text_indices = np.searchsorted(words.offsets, positions, "right") - 1
    in_bounds = positions + width <= words.offsets[text_indices + 1]
    return positions[in_bounds], text_indices[in_bounds]


def _count_shingles(
    least_needed: dict[int, int], known: KeyFilter, rows: pa.RecordBatch
):
    words = Words.of(rows["text"], NON_ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    matched_shingles = [np.zeros(0, np.int64)]
    for width in least_needed:
        shingles = _hash_shingles(hashes, width)
        matched_shingles.append(
            shingles[_find_benchmark_shingles(words, shingles, width, known)[0]]
        )
    return np.unique(np.concatenate(matched_shingles), return_counts=True)


def _find_candidates(
    overlap: OverlapConfig,
    least_needed: dict[int, int],
    known: KeyFilter,
    prefix: KeyFilter,
    rows: pa.RecordBatch,
):
    """Return each text's word count and prefix shingle occurrences, with excerpts covering all enclosing windows."""
    words = Words.of(rows["text"], NON_ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    candidates = [np.zeros((6, 0), np.int64)]
    for width, min_shingles in least_needed.items():
        shingles = _hash_shingles(hashes, width)
        positions, text_indices = _find_benchmark_shingles(
            words, shingles, width, known
        )
        starts = np.maximum(
            positions + width - overlap.window_words, words.offsets[text_indices]
        )
        ends = np.minimum(
            positions + overlap.window_words, words.offsets[text_indices + 1]
        )
        nearby_counts = np.searchsorted(
            positions, ends - width, "right"
        ) - np.searchsorted(positions, starts)
        is_candidate = prefix.passes(shingles[positions]) & (
            nearby_counts >= min_shingles
        )
        candidates.append(
            np.array(
                [
                    text_indices,
                    shingles[positions],
                    positions,
                    nearby_counts,
                    starts,
                    ends,
                ]
            )[:, is_candidate]
        )
    candidates = np.hstack(candidates)
    text_indices, shingles, positions, nearby_counts, starts, ends = candidates[
        :, np.argsort(candidates[0])
    ]
    text_starts = words.offsets[text_indices]
    int_columns = (
        pa.array(column, pa.int32())
        for column in (positions - text_starts, nearby_counts, starts - text_starts)
    )
    columns = (
        pa.array(shingles),
        *int_columns,
        pa.array(_extract_excerpts(words, starts, ends), pa.string()),
    )
    offsets = np.searchsorted(text_indices, np.arange(rows.num_rows + 1))
    return (
        rows["document"],
        words.counts,
        to_list_array(
            offsets, pa.StructArray.from_arrays(columns, list(_CANDIDATE_FIELDS))
        ),
    )


def _extract_excerpts(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    data = words.data.tobytes()
    return [
        data[start:end]
        for start, end in zip(
            words.starts[starts].tolist(), words.ends[ends - 1].tolist()
        )
    ]
