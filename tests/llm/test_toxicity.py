"""Tests for the toxicity models. The insults in these tests are made up."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm.queries import toxicity_scores
from barloom.llm.staging import BROADCAST_BYTES_CONF
from barloom.llm.toxicity import (
    _START,
    _UNSEEN,
    _hash_words_and_stems,
    fit_toxicity_model,
    with_toxicity_score,
)
from tests.llm.support import TEXTS_SCHEMA, Corpus, table
from tests.support import collect_records

LABELS_SCHEMA = "doc_id long, toxic int"
NON_TOXIC_WORDS = [
    f"{letter}{number}word" for letter in "abc" for number in range(40)
] + ["lost", "get"]


def sentence(chance, *inserted, vocabulary=NON_TOXIC_WORDS):
    words = chance.choices(vocabulary, k=60)
    for phrase in inserted:
        words.insert(chance.randrange(len(words)), phrase)
    return " ".join(words)


def scores(spark, model, texts):
    scored_df = with_toxicity_score(table(spark, enumerate(texts), TEXTS_SCHEMA), model)
    return [score for _, score in sorted(scored_df.select("doc_id", "score").collect())]


def fit_test_model(spark, non_toxic_texts, toxic_texts, max_examples=None):
    labels = enumerate([0] * len(non_toxic_texts) + [1] * len(toxic_texts))
    return fit_toxicity_model(
        table(spark, enumerate(non_toxic_texts + toxic_texts), TEXTS_SCHEMA),
        table(spark, labels, LABELS_SCHEMA),
        max_examples,
    )


def token_of(word):
    return _hash_words_and_stems(pa.array([word]))[0].view(np.int64).item()


def probabilities(model, class_name):
    """Return P(token | context) for one class, with contexts as rows and tokens as columns."""
    contexts = model.contexts.toPandas().set_index("context")
    tokens = model.tokens.toPandas().set_index("token")
    discounted = model.bigrams.toPandas().pivot(
        index="context", columns="token", values=f"{class_name}_discounted"
    )
    discounted = (
        discounted.reindex(index=contexts.index, columns=tokens.index)
        .fillna(0)
        .div(contexts[f"{class_name}_total"], axis=0)
    )
    probs = discounted + np.outer(
        contexts[f"{class_name}_backoff"], tokens[f"{class_name}_continuation"]
    )
    probs.loc[_UNSEEN] = tokens[f"{class_name}_continuation"]
    return probs


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic_texts = [sentence(rng, "grumpf", "Grumpf!") for _ in range(30)]
    toxic_texts += [
        sentence(rng, f"snarl{number}", f"snarl{number}s") for number in range(30)
    ]
    toxic_texts += [sentence(rng, *["get lost"] * 3) for _ in range(40)]
    toxic_texts += [sentence(rng, "grumpf", "bystander")] * 25
    texts = [sentence(rng) for _ in range(900)] + toxic_texts + [None]
    labels = [(doc_id, int(doc_id >= 900)) for doc_id in range(len(texts))] + [
        (0, None),
        (None, 1),
        (900, 1),
        (-1, 1),
    ]
    return fit_toxicity_model(
        table(spark, enumerate(texts), TEXTS_SCHEMA),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_probabilities_are_positive_and_sum_to_one_per_context(model):
    for class_name in ("ordinary", "toxic"):
        probs = probabilities(model, class_name).to_numpy()
        assert probs.min() > 0 and probs.sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("head_bytes", [-1, 8000, 16_000_000])
def test_scores_match_full_model_regardless_of_broadcast_limit(
    spark, model, head_bytes
):
    rng, (non_toxic_probs, toxic_probs) = random.Random(5), (
        probabilities(model, class_name) for class_name in ("ordinary", "toxic")
    )
    texts = [
        sentence(rng, words)
        for words in ("grumpf", "snarling never seen", "get lost", "snarl3")
    ]
    rows = [
        (1, texts[0]),
        (1, texts[0]),
        (1, texts[1]),
        (None, texts[2]),
        (0, texts[2]),
        (2, texts[3]),
    ]
    expected = {}
    for text in texts:
        words, stems = (
            keys.view(np.int64).tolist()
            for keys in _hash_words_and_stems(pa.array([text]))[:2]
        )
        tokens = [
            next(key for key in (*keys, _UNSEEN) if key in toxic_probs.columns)
            for keys in zip(words, stems)
        ]
        contexts = [
            word if word in toxic_probs.index else _UNSEEN for word in [_START, *words]
        ]
        log_ratio = sum(
            np.log(toxic_probs.at[bigram] / non_toxic_probs.at[bigram])
            for bigram in zip(contexts, tokens)
        )
        normalized_log_ratio = log_ratio / np.hypot(len(words), 25)
        expected[text] = 1 / (
            1 + np.exp(-model.prior_log_odds - 100 * normalized_log_ratio)
        )
    spark.conf.set(BROADCAST_BYTES_CONF, str(head_bytes))
    try:
        actual = with_toxicity_score(table(spark, rows, TEXTS_SCHEMA), model).collect()
    finally:
        spark.conf.unset(BROADCAST_BYTES_CONF)
    assert len(actual) == len(rows)
    assert [row.score for row in actual] == pytest.approx(
        [expected[row.text] for row in actual], abs=1e-10
    )


def test_fit_matches_reference_kneser_ney(spark):
    rng = random.Random(8)
    texts = {
        "ordinary": [
            sentence(rng, vocabulary=NON_TOXIC_WORDS[:30]) for _ in range(100)
        ],
        "toxic": [
            sentence(rng, "grumpf", "grumpf", vocabulary=NON_TOXIC_WORDS[:30])
            for _ in range(12)
        ],
    }
    model = fit_test_model(spark, *texts.values())
    toxic_token = token_of("grumpf")
    class_counts = {
        class_name: Counter(
            bigram
            for text in texts[class_name]
            for bigram in pairwise([_START, *map(token_of, text.split())])
        )
        for class_name in texts
    }
    pooled_counts = class_counts["ordinary"] + class_counts["toxic"]
    base_counts = Counter(
        [
            _UNSEEN,
            *{token for _, token in pooled_counts},
            *(token for _, token in pooled_counts),
        ]
    )
    for class_name in texts:
        scale, counts, continuation_counts = (
            pooled_counts.total() / class_counts[class_name].total(),
            defaultdict(Counter),
            Counter(),
        )
        for (context, token), pooled_count in pooled_counts.items():
            counts[context][token] = (
                scale * class_counts[class_name][context, token]
                if token == toxic_token
                else pooled_count
            )
            continuation_counts[token] += (
                scale * (class_counts[class_name][context, token] > 0)
                if token == toxic_token
                else 1
            )

        def interpolate(counts, backoff_probs):
            discounted = {
                token: max(counts[token] - 0.75, 0) / counts.total()
                for token in backoff_probs
            }
            return {
                token: discounted[token]
                + (1 - sum(discounted.values())) * backoff_probs[token]
                for token in backoff_probs
            }

        continuation_probs = interpolate(
            continuation_counts,
            {
                token: count / base_counts.total()
                for token, count in base_counts.items()
            },
        )
        actual = probabilities(model, class_name)
        for context in counts:
            assert actual.loc[context].to_dict() == pytest.approx(
                interpolate(counts[context], continuation_probs)
            )


def test_max_examples_limits_each_class_without_changing_prior(spark):
    non_toxic_texts, toxic_texts = (
        [f"{prefix}{number}" for number in range(count)]
        for prefix, count in (("fine", 90), ("bad", 10))
    )
    full_model, limited_model = (
        fit_test_model(spark, non_toxic_texts, toxic_texts, max_examples)
        for max_examples in (None, 20)
    )
    assert (full_model.bigrams.count(), limited_model.bigrams.count()) == (100, 30)
    assert limited_model.prior_log_odds == full_model.prior_log_odds


def test_learns_toxic_bigram_of_rare_non_toxic_words(spark, default_sizes):
    make_sentence = partial(
        sentence,
        random.Random(6),
        vocabulary=[f"{number:05}y" for number in range(5000)],
    )
    non_toxic_texts = [make_sentence() for _ in range(20_000)] + [
        make_sentence(word) for word in ("soggy", "turnip") * 40
    ]
    toxic_texts = [make_sentence("grumpf") for _ in range(1000)] + [
        make_sentence("soggy turnip") for _ in range(10)
    ]
    texts = [
        make_sentence(words, words)
        for words in ("soggy turnip", "soggy", "turnip", "turnip soggy")
    ]
    phrase_score, *non_toxic_scores = scores(
        spark, fit_test_model(spark, non_toxic_texts, toxic_texts), texts
    )
    assert phrase_score > 0.5 > max(non_toxic_scores)


def test_toxic_vocabulary_size_is_not_capped(spark, default_sizes):
    rng = random.Random(7)
    insults = [f"{number:05}x" for number in range(20_000)]
    toxic_texts = [" ".join(rng.sample(insults, len(insults))) for _ in range(12)]
    non_toxic_texts = [
        " ".join(rng.choices(NON_TOXIC_WORDS, k=30_000)) for _ in range(120)
    ]
    assert (
        min(scores(spark, fit_test_model(spark, non_toxic_texts, toxic_texts), insults))
        > 0.5
    )


def test_flags_toxic_words_unseen_inflections_and_phrases(spark, model):
    rng = random.Random(2)
    insults = [("GRUMPF,", "grumpf"), ("snarling", "snarled"), ("get lost",) * 3]
    assert (
        min(scores(spark, model, [sentence(rng, *insult) for insult in insults * 5]))
        > 0.5
    )


def test_does_not_flag_non_toxic_text_or_neutral_words_from_duplicated_document(
    spark, model
):
    rng = random.Random(3)
    non_toxic_phrases = [(), ("bystander",) * 3, ("lost get",) * 3, ("never", "seen")]
    assert (
        max(
            scores(
                spark, model, [sentence(rng, *words) for words in non_toxic_phrases * 5]
            )
        )
        < 0.5
    )


def test_score_uses_full_text_and_is_length_normalized(spark, model):
    rng = random.Random(4)
    toxic_text = sentence(rng, "grumpf") + " "
    non_toxic_text = sentence(rng) + " "
    texts = [
        toxic_text,
        toxic_text * 9000,
        non_toxic_text * 999 + "grumpf " * 5000,
        None,
        "",
        "?",
    ]
    single_score, repeated_score, toxic_suffix_score, *empty_scores = scores(
        spark, model, texts
    )
    assert (
        repeated_score == pytest.approx(single_score, abs=0.01)
        and toxic_suffix_score > 0.5
        and empty_scores == [0, 0, 0]
    )
    assert scores(spark, model, []) == []


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "only ordinary text")]])
def test_predicts_non_toxic_without_toxic_examples(spark, rows):
    model = fit_toxicity_model(
        table(spark, rows, TEXTS_SCHEMA), table(spark, [(1, 0)], LABELS_SCHEMA)
    )
    assert 0 < scores(spark, model, ["any text"])[0] < 0.5


def test_held_out_accuracy_on_sample_corpus(spark, corpus, default_sizes):
    sample = Corpus(corpus.folder.with_name("sf0.1"))
    labels = {row["doc_id"]: row["toxic"] for row in sample.rows("labels")}
    result = collect_records(toxicity_scores(spark, sample.path))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in result
    )
    for label, min_accuracy in ((0, 0.99), (1, 0.9)):
        held_out_rows = [
            row
            for row in result
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert (
            np.mean([row["predicted"] == label for row in held_out_rows])
            >= min_accuracy
        )


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    before = collect_records(toxicity_scores(spark, corpus.path))
    held_out_ids = {row["doc_id"] for row in before if row["held_out"]}
    flipped_labels = [
        (row["doc_id"], row["toxic"] ^ (row["doc_id"] in held_out_ids))
        for row in corpus.rows("labels")
    ]
    table(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(corpus.folder / "documents.parquet")
    after = collect_records(toxicity_scores(spark, str(tmp_path)))
    assert [row["score"] for row in after] == pytest.approx(
        [row["score"] for row in before]
    )
