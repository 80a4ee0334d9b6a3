"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import random
import re
from fractions import Fraction

import pytest

from barloom.llm.decontamination import (
    OverlapConfig,
    compute_contamination,
    drop_contaminated,
    find_benchmark_matches,
)
from barloom.llm.queries import benchmark_overlap
from barloom.llm.queries_sql import BENCHMARK_OVERLAP_SQL
from tests.llm.support import TEXTS_SCHEMA, replace_random_words, random_words, table
from tests.support import assert_rows_equal, collect_records

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force_matches(text, items, overlap):
    """Compare every sliding window of the text with every benchmark n-gram."""
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        window_size = min(len(split_words(item)), overlap.window_words)
        shingle_size = min(window_size, overlap.shingle_words)
        for probe in ngrams(split_words(item), window_size) if window_size else ():
            probe_shingles = set(ngrams(probe, shingle_size))
            for start, window in enumerate(ngrams(words, min(window_size, len(words)))):
                containment = Fraction(
                    len(probe_shingles.intersection(ngrams(window, shingle_size))),
                    len(probe_shingles),
                )
                if containment >= Fraction(str(overlap.min_containment)) and (
                    window == probe or not overlap.verbatim
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def assert_matches_brute_force(spark, documents, items, overlap=OverlapConfig()):
    actual = []
    for row in collect_records(
        compute_contamination(
            table(spark, documents, TEXTS_SCHEMA),
            table(spark, items, ITEMS_SCHEMA),
            overlap,
        )
    ):
        hit_positions = [
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        ]
        assert row["n_hit"] == len(hit_positions)
        actual.append((row["doc_id"], row["n_words"], hit_positions, row["item_ids"]))
    expected = [
        (doc_id, *brute_force_matches(text, items, overlap))
        for doc_id, text in documents
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    return sum(bool(hit_positions) for _, _, hit_positions, _ in actual)


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapConfig(),
        OverlapConfig(6, 1.0, False, 2),
        OverlapConfig(12, 0.7, False),
        OverlapConfig(30, 0.3, False, 4),
    ],
)
def test_candidate_filters_have_no_false_negatives(spark, overlap):
    rng = random.Random(1)
    vocabulary = "a b c d e f g é".split()
    items = [rng.choices(vocabulary, k=length) for length in (4, 5, 9, 10, 11, 25, 40)]
    texts = []
    for _ in range(80):
        item = rng.choice(items)
        excerpt = replace_random_words(rng, item, rng.randrange(3))[rng.randrange(3) :]
        texts.append(
            rng.choices(vocabulary, k=rng.randrange(15))
            + excerpt
            + rng.choices(vocabulary, k=rng.randrange(15))
        )
    documents, items = (
        list(enumerate(map(" ".join, word_lists), 7)) for word_lists in (texts, items)
    )
    assert 10 < assert_matches_brute_force(spark, documents, items, overlap) < 80


@pytest.mark.usefixtures("without_broadcasts")
def test_edge_case_rows_match_brute_force(spark):
    question = "What is 2+2, my_dear FRIEND? Écoute bien\x00la réponse"
    items = [
        (9, question),
        (10, question),
        (10, question),
        (2, "Zebra"),
        (3, "two words"),
        (4, "?!"),
        (5, None),
    ]
    items += [(None, "no id here"), (6, "la " * 30)]
    long_text = " ".join(random_words(random.Random(2), 20_000))
    documents = [
        (1, f"So: {question.replace(' ', ' - ')}."),
        (1, "another text"),
        (2, question.replace("É", "é")),
    ]
    documents += [
        (3, "zebra ZEBRAS two"),
        (4, "words two  words"),
        (None, "No id here"),
    ]
    documents += [(5, None), (6, ""), (7, "...")]
    documents += [
        (8, f"{long_text} {question}"),
        (9, "la " * 9),
        (10, "la " * 500),
        documents[0],
    ]
    assert assert_matches_brute_force(spark, documents, items) == 7


@pytest.mark.parametrize(
    "documents, items",
    [([], [(1, "a b c")]), ([(1, "a b c")], []), ([(1, None)], [(1, None)])],
)
def test_empty_tables(spark, documents, items):
    assert assert_matches_brute_force(spark, documents, items) == 0


def test_fuzzy_matching_reports_containment_and_drops_edited_item(spark):
    item = random_words(random.Random(3), 22)
    item = [word.replace("-", "") for word in item]
    rows = [
        (1, " ".join([*item[:10], "other", *item[11:]])),
        (1, "clean"),
        (None, "clean"),
        (None, " ".join(item)),
    ]
    documents_df = table(spark, rows, TEXTS_SCHEMA)
    benchmark_df = table(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    fuzzy_config = OverlapConfig(window_words=50, min_containment=0.8, verbatim=False)
    matches_df = find_benchmark_matches(
        documents_df, benchmark_df, fuzzy_config
    ).matches.select("document.doc_id", "containment")
    assert dict(matches_df.collect()) == {1: 17 / 20, None: 1.0}
    clean_df = drop_contaminated(documents_df, benchmark_df, fuzzy_config)
    assert clean_df.columns == documents_df.columns and {
        row[:2] for row in clean_df.collect()
    } == set(rows[1:3])


def test_sample_corpus_overlap_matches_sql(spark, corpus):
    expected = corpus.sql(BENCHMARK_OVERLAP_SQL)
    assert_rows_equal(benchmark_overlap(spark, corpus.path), expected, ["doc_id"])
    assert 0 < sum(row["contaminated"] for row in expected) < len(expected) / 4
