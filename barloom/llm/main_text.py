"""Extract the main text of web pages as their maximum-scoring subsequence (Pasternack and Roth, 2009).

For each token kind, the probability p of being in the main text is estimated from labelled pages. A word
scores p and a tag scores log p, and one linear scan finds the token span with the highest sum. Every page
is scored with the same weights. An element classified as boilerplate by its learned cues, such as an advert
in the middle of an article, is collapsed into a single tag.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.html_tokens import (
    INLINE_TAGS,
    LAYOUT_TAGS,
    LINK_TEXT,
    OTHER_TAG,
    PROSE_TAGS,
    TEXT,
    Page,
    Token,
    parse_html,
)
from barloom.llm.kernels import Batches, map_batches, map_slices, share, slice_batches
from barloom.llm.page_cues import MAX_CUE_WEIGHT, PageOutline, get_prior_weight

_BOILERPLATE_TAG = "#furniture"
_WORD_KINDS = (TEXT, LINK_TEXT)
# Prior probability that a token of each kind is in the main text.
_PRIOR_PROBABILITIES = {
    **dict.fromkeys(INLINE_TAGS | PROSE_TAGS, 0.9),
    **dict.fromkeys(LAYOUT_TAGS, 0.2),
    **{
        TEXT: 0.9,
        LINK_TEXT: 0.2,
        "a": 0.5,
        "article": 0.05,
        OTHER_TAG: 0.9,
        _BOILERPLATE_TAG: 0.8,
    },
}
# Weight of the prior, in pseudo-observations.
_PRIOR_STRENGTH = 10
_MIN_TAG_PROBABILITY = 0.05
# Minimum word count used when scoring a headline.
_HEADLINE_WORDS = 10
_SAMPLING_BUCKETS = 1 << 40


class ExtractionWeights(NamedTuple):
    kinds: dict[str, float]
    """The score of a word or tag of each kind."""
    cues: dict[str, float]
    """The weight of each cue observed in the labelled pages."""


def fit_token_weights(
    pages: DataFrame, label_col: str | None = None, max_pages: int = 20_000
) -> ExtractionWeights:
    """Fit weights on the labelled pages in a hash-based sample of about ``max_pages`` rows of ``pages`` (html).

    Labels come from ``label_col``, which holds the main text with one line per block, falling back
    to the article declared in the page's own markup. Pages with neither are skipped. If no pages
    are labelled, the weights default to the priors.
    """

    def count_observations(batches: Batches):
        total_counts, main_counts = Counter(), Counter()
        for batch in slice_batches(batches, "html"):
            for html, main_text in zip(
                batch["html"].to_pylist(), batch["main_text"].to_pylist()
            ):
                for key, amount, is_main in _extract_observations(
                    parse_html(html or ""), main_text
                ):
                    total_counts[key] += amount
                    main_counts[key] += amount * is_main
        yield list(
            zip(
                *(
                    (*key, count, main_counts[key])
                    for key, count in total_counts.items()
                )
            )
        )

    labelled = pages.select(
        "html",
        (F.col(label_col) if label_col else F.lit(None))
        .cast("string")
        .alias("main_text"),
    )
    sampled = labelled.filter(
        F.pmod(F.xxhash64("html"), F.lit(_SAMPLING_BUCKETS))
        < _SAMPLING_BUCKETS * max_pages / max(pages.count(), 1)
    )
    partial_counts = map_batches(
        sampled,
        count_observations,
        "is_cue boolean, name string, seen long, within long",
    )
    counts = {
        (is_cue, name): sums
        for is_cue, name, *sums in partial_counts.groupBy("is_cue", "name")
        .sum()
        .collect()
    }

    def estimate_probability(is_cue: bool, name: str, prior: float) -> float:
        total_count, main_count = counts.get((is_cue, name), (0, 0))
        return (main_count + _PRIOR_STRENGTH * prior) / (total_count + _PRIOR_STRENGTH)

    kind_probs = {
        kind: estimate_probability(False, kind, prior)
        for kind, prior in _PRIOR_PROBABILITIES.items()
    }
    cue_probs = {
        name: estimate_probability(
            True, name, 1 / (1 + math.exp(-get_prior_weight(name)))
        )
        for is_cue, name in counts
        if is_cue
    }
    return ExtractionWeights(
        {
            kind: p if kind in _WORD_KINDS else math.log(max(p, _MIN_TAG_PROBABILITY))
            for kind, p in kind_probs.items()
        },
        {
            cue: min(math.log(p / (1 - p)), MAX_CUE_WEIGHT)
            for cue, p in cue_probs.items()
        },
    )


def extract_main_text(pages: DataFrame, weights: ExtractionWeights) -> DataFrame:
    """Return page_id, url and the highest-scoring region's ``text`` for each row of ``pages`` (page_id, url, html).

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines. Boilerplate such as menus, adverts and comments is removed even within the
    region. Null html and pages without main text produce an empty string, and ties resolve to the first
    region. Duplicate rows and null ids are preserved, other columns are ignored, and no shuffle is required.
    """
    broadcast_weights = share(pages.sparkSession, weights)

    def extract_batch(batch: pa.RecordBatch):
        return (
            batch["page_id"],
            batch["url"],
            [
                extract_page_text(html or "", broadcast_weights.value)
                for html in batch["html"].to_pylist()
            ],
        )

    return map_slices(
        pages.select("page_id", "url", "html"),
        "html",
        extract_batch,
        "page_id long, url string, text string",
    )


def extract_page_text(html: str, weights: ExtractionWeights) -> str:
    """Return the text of the blocks that overlap the page's highest-scoring token span."""
    page = parse_html(html)
    tokens = _collapse_boilerplate(
        page, PageOutline(page.elements, weights.cues).is_furniture
    )
    region = find_max_subarray(
        weights.kinds[token.kind] * token.amount for token in tokens
    )
    return "\n".join(
        text
        for text, block in _iter_text_blocks(tokens)
        if block.start < region.stop and region.start < block.stop
    )


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the index range of the first maximum-sum subarray (Kadane's algorithm); empty if no score is positive."""
    best_range = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_range = range(start, index + 1)
            best_sum = running_sum
    return best_range


def _collapse_boilerplate(page: Page, is_boilerplate: Sequence[bool]) -> list[Token]:
    """Return the page's tokens with each outermost boilerplate element replaced by a single tag."""
    tokens, collapsed_elements = [], set()
    for token in page.tokens:
        element = page.elements[token.element]
        if not is_boilerplate[token.element]:
            is_headline = element.name == "h1" and token.kind == TEXT and token.amount
            tokens.append(
                token._replace(amount=max(token.amount, _HEADLINE_WORDS))
                if is_headline
                else token
            )
        elif (
            not is_boilerplate[element.parent]
            and token.element not in collapsed_elements
        ):
            collapsed_elements.add(token.element)
            tokens.append(token._replace(kind=_BOILERPLATE_TAG))
    return tokens


def _iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[str, range]]:
    """Yield the text and token index range of each non-empty block."""
    for _, group in groupby(
        range(len(tokens)), lambda index: tokens[index].text is None
    ):
        indices = list(group)
        if words := "".join(tokens[index].text or "" for index in indices).split():
            yield " ".join(words), range(indices[0], indices[-1] + 1)


def _match_labelled_tokens(tokens: Sequence[Token], main_text: str) -> Iterator[Token]:
    """Yield the tokens of the main text's lines from the densest matching region. Each line matches at most once."""
    line_counts = Counter(main_text.split("\n"))
    blocks = list(_iter_text_blocks(tokens))
    region = find_max_subarray(
        len(text) if text in line_counts else -1 for text, _ in blocks
    )
    for text, block in blocks[region.start : region.stop]:
        if line_counts[text]:
            line_counts[text] -= 1
            yield from tokens[block.start : block.stop]


def _extract_observations(
    page: Page, main_text: str | None
) -> Iterator[tuple[tuple[bool, str], int, bool]]:
    """Yield ``((is_cue, name), count, is_main)`` training observations for a page's token kinds and cues."""
    outline = PageOutline(page.elements, {})
    if main_text is not None:
        main_tokens = _match_labelled_tokens(page.tokens, main_text)
    elif outline.article is not None:
        in_article = outline.within(outline.article)
        main_tokens = [
            token
            for token in page.tokens
            if in_article[token.element] and not outline.is_furniture[token.element]
        ]
    else:
        return
    main_tokens = {token for token in main_tokens if token.text and token.amount}
    main_elements = {token.element for token in main_tokens}
    for element_index in reversed(range(len(page.elements))):
        if element_index in main_elements:
            main_elements.add(page.elements[element_index].parent)

    # Count each cue once per page, so a class or id that wraps both the article and boilerplate is not penalized.
    child_elements = (
        element_index
        for element_index, element in enumerate(page.elements)
        if element.words and element.parent in main_elements
    )
    main_cues = set().union(*map(outline.cues, main_elements))
    yield from (
        ((True, cue), 1, cue in main_cues)
        for cue in main_cues.union(*map(outline.cues, child_elements))
    )

    tokens = _collapse_boilerplate(
        page,
        [
            is_boilerplate and element_index not in main_elements
            for element_index, is_boilerplate in enumerate(outline.is_furniture)
        ],
    )
    region = [index for index, token in enumerate(tokens) if token in main_tokens]
    for index, token in enumerate(tokens):
        yield (False, token.kind), token.amount, bool(region) and region[
            0
        ] - 1 <= index <= region[-1] + 1
