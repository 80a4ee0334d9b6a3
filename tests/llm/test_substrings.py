import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import substrings
from barloom.llm.chaining import (
    Match,
    align_chain,
    chain_matches,
    find_maximal_matches,
    candidate_word_mask,
)
from barloom.llm.queries import passage_dedup
from barloom.llm.seeds import PassageDedupConfig
from barloom.llm.substrings import remove_passages, find_repeated_passages
from tests.llm.support import TEXTS_SCHEMA, replace_random_words, random_words, table
from tests.support import collect_records


def run_substring_dedup(spark, rows, config=PassageDedupConfig()):
    documents_df = table(spark, rows, TEXTS_SCHEMA)
    return collect_records(
        remove_passages(documents_df, find_repeated_passages(documents_df, config))
    )


def removed_positions(row):
    return {
        position
        for passage in row["passages"]
        for position in range(passage["start"], passage["end"])
    }


def ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_word != right_word),
                )
            )
    return row[-1]


def has_similar_passage(words, source):
    """Return whether a span of 50+ words is at least 80% identical to a source span with the same first and last words."""
    for start, source_start in (
        (i, j) for i in range(len(words) - 49) for j in range(len(source) - 39)
    ):
        if words[start] == source[source_start]:
            row = list(range(len(source) - source_start + 1))
            for i, word in enumerate(words[start:], 1):
                prev_row, row = row, [i]
                for j, source_word in enumerate(source[source_start:], 1):
                    row.append(
                        min(
                            prev_row[j] + 1,
                            row[-1] + 1,
                            prev_row[j - 1] + (word != source_word),
                        )
                    )
                    if word == source_word and i >= 50 and 5 * row[-1] <= max(i, j):
                        return True
    return False


def assert_no_duplicate_ngrams_remain(texts, result, length):
    doc_id_by_ngram = {}
    for row in result:
        removed = removed_positions(row)
        for start, ngram in enumerate(ngrams(texts[row["doc_id"]].split(), length)):
            if not removed.issuperset(range(start, start + length)):
                assert doc_id_by_ngram.setdefault(ngram, row["doc_id"]) == row["doc_id"]


@settings(deadline=None)
@given(
    st.sets(
        st.builds(Match, st.integers(0, 300), st.integers(0, 300), st.integers(1, 30)),
        min_size=1,
        max_size=12,
    )
)
def test_best_chain_matches_quadratic_recurrence(matches):
    def gap_penalty(first, second):
        skipped = (
            second.start - first.start - first.length,
            second.source_start - first.source_start - first.length,
        )
        return sum(skipped) / 16 if min(skipped) >= 0 else float("inf")

    best_scores = {}
    for match in sorted(matches):
        best_scores[match] = match.length + max(
            [
                0,
                *(
                    score - gap_penalty(prev, match)
                    for prev, score in best_scores.items()
                ),
            ]
        )
    chains = list(chain_matches(matches))
    score = sum(match.length for match in chains[0]) - sum(
        gap_penalty(*pair) for pair in pairwise(chains[0])
    )
    assert score == max(best_scores.values())
    assert sorted(match for chain in chains for match in chain) == sorted(matches)


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2)
def test_maximal_matches_cover_each_common_ngram_once(words, source):
    matches = find_maximal_matches(
        np.array(words, np.uint32), np.array(source, np.uint32), 3
    )
    common = [
        (i, j)
        for i, ngram in enumerate(ngrams(words, 3))
        for j, source_ngram in enumerate(ngrams(source, 3))
        if ngram == source_ngram
    ]
    assert (
        sorted(
            (i + offset, j + offset)
            for i, j, length in matches
            for offset in range(length - 2)
        )
        == common
    )
    assert not any((i - 1, j - 1) in common for i, j, _ in matches)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 7), st.sampled_from(["both"] * 6 + ["text", "source"])
        ),
        max_size=14,
    )
)
def test_candidate_mask_includes_all_passage_words(edit_script):
    words, source = (
        [word for word, side in edit_script if side != excluded_side]
        for excluded_side in ("source", "text")
    )
    texts = np.array(words, np.uint32), np.array(source, np.uint32)
    text_mask = candidate_word_mask(*texts, 0.8, 5)
    source_mask = candidate_word_mask(*texts[::-1], 0.8, 5)
    for (start, end), (source_start, source_end) in product(
        *(combinations(range(len(text) + 1), 2) for text in texts)
    ):
        max_length = max(end - start, source_end - source_start)
        if (
            end - start >= 5
            and 5 * edit_distance(words[start:end], source[source_start:source_end])
            <= max_length
        ):
            assert (
                text_mask[start:end].all()
                and source_mask[source_start:source_end].all()
            )


def test_candidate_mask_excludes_shared_line_and_short_repeated_word_run():
    line = np.arange(100, 130, dtype=np.uint32)
    repeated_words = np.ones(900, np.uint32)
    assert not candidate_word_mask(np.arange(300, dtype=np.uint32), line, 0.8, 50).any()
    assert not candidate_word_mask(
        np.concatenate([line, repeated_words[:39], line]), repeated_words, 0.8, 50
    ).any()


def test_alignment_counts_substitutions_insertions_and_deletions():
    source = list(range(100))
    words = [
        -1,
        -2,
        *source[10:30],
        -3,
        *source[31:50],
        -4,
        -5,
        *source[50:70],
        *source[71:90],
        -6,
        91,
    ]
    assert list(
        align_chain(words, source, [Match(23, 31, 8), Match(44, 50, 8)], 0.8)
    ) == [(2, 83, 10, 90, 4)]


@pytest.mark.usefixtures("without_broadcasts")
def test_removes_duplicate_passages_from_later_documents(spark):
    rng = random.Random(2)
    passage = random_words(rng, 120)
    prefix = random_words(rng, 30)
    suffix = random_words(rng, 30)
    long_doc = random_words(rng, 60_000)
    near_duplicate = [
        *passage[:30],
        "new",
        *passage[31:60],
        "added",
        *passage[60:90],
        *passage[91:],
    ]
    texts = {
        1: [*random_words(rng, 40), *passage, *random_words(rng, 40)],
        2: [*prefix, *passage, *suffix],
        3: ["first", *near_duplicate, "\nlast"],
        4: ["fifty", *passage[:50], "words"],
        5: ["only", *passage[:49], "words"],
        6: [word.replace("w", "W") for word in passage],
        7: random_words(rng, 60) * 3,
        8: long_doc,
        9: [*long_doc[:30_000], *random_words(rng, 20), *long_doc[30_000:]],
        10: ["again"] * 400,
        11: ["again"] * 70,
    }
    rows = [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    edge_cases = [
        (20, None),
        (21, ""),
        (22, " \n"),
        (None, rows[0][1]),
        rows[0],
        rows[1],
    ]
    result = run_substring_dedup(spark, rows + edge_cases)
    assert len(result) == len(rows + edge_cases)
    deduplicated_texts = {
        2: " ".join(prefix + suffix),
        3: "first\nlast",
        4: "fifty words",
        6: "",
        11: "",
    }
    deduplicated_texts[9] = " ".join(texts[9][30_000:30_020])
    assert {row["doc_id"]: row["text"] for row in result} == dict(
        rows + edge_cases
    ) | deduplicated_texts
    rows_by_id = {row["doc_id"]: row for row in result}
    expected_passage = {
        "start": 1,
        "end": 121,
        "source_start": 40,
        "source_end": 160,
        "edits": 3,
        "source_id": 1,
    }
    assert (
        rows_by_id[3]["passages"],
        rows_by_id[3]["removed_words"],
        rows_by_id[11]["removed_words"],
    ) == ([expected_passage], 120, 70)


def test_finds_passage_when_all_seeds_first_occur_elsewhere(spark):
    rng = random.Random(3)
    passage = random_words(rng, 70)
    fragment_docs = [
        [*random_words(rng, 30), *fragment, *random_words(rng, 30)]
        for fragment in ngrams(passage, 12)
    ]
    texts = [
        " ".join(words)
        for words in (*fragment_docs, ["one", *passage], ["two", *passage, "three"])
    ]
    result = {
        row["doc_id"]: row["text"]
        for row in run_substring_dedup(spark, enumerate(texts))
    }
    assert result == dict(enumerate([*texts[:-1], "two three"]))


def test_removes_near_duplicate_when_fragments_first_occur_elsewhere(spark):
    rng = random.Random(5)
    a, b, c, d = (random_words(rng, 45) for _ in range(4))
    texts = {1: a, 2: b, 3: a + b, 4: [*a, "x", *b], 20: c + d, 21: [*c, "y", *d]}
    # These earlier documents contain both fragments, but the gap puts them just below 80% identity.
    texts |= {doc_id: c + random_words(rng, 23) + d for doc_id in range(10, 15)}
    texts = {doc_id: " ".join(words) for doc_id, words in texts.items()}
    assert {
        row["doc_id"]: row["text"] for row in run_substring_dedup(spark, texts.items())
    } == texts | {4: "", 21: ""}


def test_fully_removes_evenly_edited_duplicates_down_to_min_identity(spark):
    rng, texts, expected = random.Random(6), [], []
    for edit_interval, prefix_length, length in [
        (5, 0, 59),
        (6, 0, 59),
        (10, 0, 59),
        (20, 0, 59),
        (7, 100, 300),
        (5, 100, 299),
    ] * 5:
        passage = random_words(rng, length)
        near_duplicate = [
            word if position <= prefix_length or position % edit_interval else "changed"
            for position, word in enumerate(passage, 1)
        ]
        texts += [
            " ".join(random_words(rng, 20) + words + random_words(rng, 20))
            for words in (passage, near_duplicate)
        ]
        expected += [set(), set(range(20, 20 + length))]
    result = run_substring_dedup(spark, enumerate(texts))
    assert {row["doc_id"]: removed_positions(row) for row in result} == dict(
        enumerate(expected)
    )


def test_alignment_across_long_insertion_requires_chaining():
    source = list(range(90))
    inserted = list(range(100, 110))
    # The insertion repeats words from the end of the source, creating an intervening match that cannot chain with the others.
    words = source[:45] + inserted[:3] + source[85:89] + inserted[3:6] + source[45:]
    matches = find_maximal_matches(
        np.array(words, np.uint32), np.array(source, np.uint32), 4
    )
    assert [
        alignment
        for chain in chain_matches(matches)
        for alignment in align_chain(words, source, chain, 0.8)
    ] == [(0, 100, 0, 90, 10)]
    assert [
        alignment
        for match in matches
        for alignment in align_chain(words, source, [match], 0.8)
    ] == []


def test_removes_duplicates_with_inserted_or_deleted_block(spark):
    rng, texts, expected = random.Random(8), [], []
    for side_length, block_length, removed_count in [
        (45, 10, 100),
        (20, 10, 50),
        (40, 20, 100),
        (40, 21, 0),
    ]:
        prefix = random_words(rng, side_length)
        suffix = random_words(rng, side_length)
        texts += [prefix + suffix, prefix + random_words(rng, block_length) + suffix]
        expected += [0, removed_count]
    passage = random_words(rng, 100)
    texts = [*texts, passage, passage[:40] + passage[60:]]
    expected = [*expected, 0, 80]
    result = run_substring_dedup(spark, enumerate(map(" ".join, texts)))
    assert {row["doc_id"]: row["removed_words"] for row in result} == dict(
        enumerate(expected)
    )


def test_recall_against_brute_force_identity_search(spark):
    rng, texts, edit_counts = random.Random(9), [], [12, 9, 6] * 60
    for edits in edit_counts:
        passage = random_words(rng, 60)
        near_duplicate = [[word] for word in passage]
        for position in rng.sample(range(60), edits):
            near_duplicate[position] = rng.choice(
                [["new"], ["new"], [], ["new", passage[position]]]
            )
        texts += [
            random_words(rng, 8) + words + random_words(rng, 8)
            for words in (passage, sum(near_duplicate, []))
        ]
    detected_ids = {
        row["doc_id"]
        for row in run_substring_dedup(spark, enumerate(map(" ".join, texts)))
        if row["passages"]
    }
    expected_ids = {
        doc_id
        for doc_id in range(1, len(texts), 2)
        if has_similar_passage(texts[doc_id], texts[doc_id - 1])
    }
    assert detected_ids <= expected_ids
    for edits in set(edit_counts):
        expected_subset = {
            doc_id for doc_id in expected_ids if edit_counts[doc_id // 2] == edits
        }
        assert len(expected_subset) > 50 and len(
            expected_subset & detected_ids
        ) >= 0.95 * len(expected_subset)


def test_comparisons_grow_linearly_on_shared_boilerplate(spark, monkeypatch):
    rng = random.Random(10)
    comparison_counts = []
    original_compare = substrings._compare
    monkeypatch.setattr(
        substrings,
        "_compare",
        lambda *args: comparison_counts.append(args[0].count())
        or original_compare(*args),
    )
    header = random_words(rng, 25)
    footer = random_words(rng, 25)
    texts = [
        " ".join(random_words(rng, 9) + header + random_words(rng, 14) + footer)
        for _ in range(300)
    ]
    assert not any(
        row["passages"] for row in run_substring_dedup(spark, enumerate(texts))
    )
    assert 299 <= sum(comparison_counts) <= 3 * 300


def test_documents_built_from_shared_fragments_against_brute_force(spark):
    rng = random.Random(4)
    config = PassageDedupConfig(min_words=20)
    fragments = [random_words(rng, rng.randrange(3, 40)) for _ in range(12)]
    documents = (
        [word for fragment in rng.choices(fragments, k=5) for word in fragment]
        for _ in range(120)
    )
    texts = dict(
        enumerate(
            " ".join(replace_random_words(rng, words, rng.randrange(3)))
            for words in documents
        )
    )
    result = run_substring_dedup(spark, texts.items(), config)
    assert_no_duplicate_ngrams_remain(texts, result, 20)
    for row in result:
        words, removed = texts[row["doc_id"]].split(), removed_positions(row)
        assert row["text"].split() == [
            word for position, word in enumerate(words) if position not in removed
        ]
        for passage in row["passages"]:
            duplicate = words[passage["start"] : passage["end"]]
            source = texts[passage["source_id"]].split()[
                passage["source_start"] : passage["source_end"]
            ]
            assert passage["source_id"] < row["doc_id"] and len(duplicate) >= 20
            assert (
                edit_distance(duplicate, source)
                <= passage["edits"]
                <= 0.2 * max(len(duplicate), len(source))
            )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_tables_without_passages(spark, rows):
    assert (
        sorted((row["doc_id"], row["text"]) for row in run_substring_dedup(spark, rows))
        == rows
    )


def test_no_long_duplicate_ngrams_remain_in_sample_corpus(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in corpus.rows("documents")}
    result = collect_records(passage_dedup(spark, corpus.path))
    assert_no_duplicate_ngrams_remain(texts, result, 50)
    unchanged_rows = [row for row in result if not row["passages"]]
    assert len(result) > len(unchanged_rows) > 0.7 * len(texts)
    assert all(row["text"] == texts[row["doc_id"]] for row in unchanged_rows)
