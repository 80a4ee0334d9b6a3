import random
from itertools import combinations

import numpy as np
import pytest

from barloom.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    compute_sketches,
    find_near_duplicates,
)
from barloom.llm.queries import document_dedup
from barloom.llm.queries_sql import DOCUMENT_DEDUP_SQL
from tests.llm.support import (
    TEXTS_SCHEMA,
    replace_random_words,
    random_words,
    smallest_reachable,
    table,
)
from tests.support import assert_rows_equal


def reference_groups(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    )
    groups = smallest_reachable(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in groups.items()
    )


@pytest.mark.parametrize("union", [1, 5, 40, 5000])
def test_sketches_are_dense_and_estimate_jaccard_similarity(union):
    elements = np.random.default_rng(1).integers(
        1 << 63, size=(200, union), dtype=np.uint64
    )
    num_exclusive = union // 5
    sets = np.stack(
        [elements[:, : union - num_exclusive], elements[:, num_exclusive:]], axis=1
    )
    sketches = compute_sketches(
        sets.ravel(), np.arange(401) * (union - num_exclusive), 128
    )
    assert (sketches < np.iinfo(np.uint64).max).all()
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    similarity = (union - 2 * num_exclusive) / union
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    # Within tolerance, the variance must not exceed that of 128 independent hash functions.
    assert estimates.var() <= 1.25 * similarity * (1 - similarity) / 128


@pytest.mark.parametrize("width", [2, 5])
def test_duplicate_groups_match_brute_force(spark, width):
    rng = random.Random(width)
    base_doc = random_words(rng, 30 * width)
    edit_chain = [random_words(rng, 30 * width)]
    long_doc = random_words(rng, 100_000)
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    borderline_docs = [random_words(rng, 99 + width) for _ in range(30)]
    texts = (
        [replace_random_words(rng, base_doc, rng.randrange(6)) for _ in range(150)]
        + edit_chain
        + [long_doc, long_doc[9_000:]]
    )
    texts += borderline_docs + [
        words[: -20 - index % 2] for index, words in enumerate(borderline_docs)
    ]
    texts = [" ".join(words) for words in texts]
    texts += [None, None, "", " \t", "One", "one\n", "Ä b", "ä b", "a a a a a a a"]
    texts = dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    rows = [*texts.items(), *list(texts.items())[:3], (None, "one")]
    actual = find_near_duplicates(
        table(spark, rows, TEXTS_SCHEMA), MinHashConfig(width, block_rows=16)
    ).collect()
    assert sorted(tuple(row)[:4] for row in actual) == reference_groups(texts, width)
    assert sum(row.n_rows for row in actual) == len(rows) - 1


@pytest.mark.usefixtures("without_broadcasts")
def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A b c"),
        (3, "other"),
        (4, None),
        (5, None),
        (None, "a b c"),
    ]
    documents_df = table(spark, rows, TEXTS_SCHEMA)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        3,
        4,
        5,
        None,
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, [], TEXTS_SCHEMA)).count() == 0


def test_sample_corpus_duplicate_groups_match_sql(spark, corpus):
    assert_rows_equal(
        document_dedup(spark, corpus.path), corpus.sql(DOCUMENT_DEDUP_SQL), ["doc_id"]
    )
