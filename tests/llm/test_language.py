import math
import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from barloom.llm.language import (
    _NGRAM_HASH_MULTIPLIERS,
    fit_language_model,
    identify_languages,
    build_output_code,
)
from barloom.llm.queries import document_languages
from tests.llm.support import TEXTS_SCHEMA, table
from tests.support import collect_records

EXAMPLES_SCHEMA = "lang string, text string"
# Alphabets for synthetic languages, each of which gets its own set of syllables.
ALPHABETS = {f"l{index}": "abcdefghiklmnoprstu" for index in range(9)} | {
    "el": "αβγδεζηθ",
    "zh": "的一是不了人我在",
}


def generate_text(rng, lang, num_words=40):
    syllable_rng = random.Random(lang)
    syllables = ["".join(syllable_rng.choices(ALPHABETS[lang], k=3)) for _ in range(25)]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def predict_languages(spark, model, texts):
    return identify_languages(
        table(spark, enumerate(texts), TEXTS_SCHEMA), model
    ).collect()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    examples = [
        (lang, generate_text(rng, lang)) for lang in [*ALPHABETS] * 20 + ["l0"] * 300
    ]
    return fit_language_model(
        table(
            spark,
            [*examples, (None, "no label"), ("l1", None), ("l1", "")],
            EXAMPLES_SCHEMA,
        )
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 11, 100])
def test_code_words_differ_in_at_least_half_their_bits(languages):
    code = build_output_code(languages)
    assert (
        min((first != second).mean() for first, second in combinations(code, 2)) >= 0.5
    )
    assert (np.abs(code.sum(axis=0)) < languages).all()


def test_decoding_corrects_bit_errors(model):
    margins = model.code_words * np.where(
        np.arange(model.code_words.shape[1]) % 5 == 0, -1, 1
    )
    assert model.losses(margins).argmin(axis=1).tolist() == list(range(len(ALPHABETS)))


def test_predicts_language_of_unseen_texts(spark, model):
    rng, langs = random.Random(2), [*ALPHABETS] * 10
    predictions = predict_languages(
        spark, model, [generate_text(rng, lang) for lang in langs]
    )
    assert [row.lang_pred for row in predictions] == langs
    assert all(0.8 < row.score <= 1 and not row.ambiguous for row in predictions)


def test_handles_mixed_long_and_non_alphabetic_texts(spark, model):
    rng = random.Random(3)
    mixed_text = f"{generate_text(rng, 'l1', 500)} {generate_text(rng, 'l2', 500)}"
    long_text = f"{generate_text(rng, 'l1', 3000)} {generate_text(rng, 'l2', 200_000)}"
    mixed_pred, long_pred, *non_alpha_preds = predict_languages(
        spark, model, [mixed_text, long_text, None, "", "12 ?! ٣ 😀"]
    )
    assert mixed_pred.ambiguous and mixed_pred.lang_pred in ("l1", "l2")
    assert (long_pred.lang_pred, long_pred.ambiguous) == ("l2", False)
    assert {(row.lang_pred, row.score, row.ambiguous) for row in non_alpha_preds} == {
        ("und", 0, True)
    }
    assert predict_languages(spark, model, []) == []


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], "und"),
        ([("xx", "")], "xx"),
        ([("b", "same text"), ("a", "same text")], "a"),
    ],
)
def test_handles_degenerate_training_sets(spark, examples, expected):
    assert (
        predict_languages(
            spark, fit_language_model(table(spark, examples, EXAMPLES_SCHEMA)), ["text"]
        )[0].lang_pred
        == expected
    )


def test_supports_many_languages(spark):
    def generate_hex_text(lang, rng):
        return " ".join(
            rng.choices(
                [
                    random.Random(lang * 9 + word_idx).randbytes(4).hex()
                    for word_idx in range(9)
                ],
                k=60,
            )
        )

    rng = random.Random(4)
    digits_to_letters = str.maketrans("0123456789", "ghijklmnop")
    examples = [
        (f"l{lang}", generate_hex_text(lang, rng).translate(digits_to_letters))
        for lang in range(300)
    ]
    predictions = predict_languages(
        spark,
        fit_language_model(table(spark, examples, EXAMPLES_SCHEMA)),
        [text for _, text in examples],
    )
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in examples]


def test_predictions_match_reference_decoder(spark, model):
    def compute_losses(text):
        data = f" {text} ".encode()
        ngrams = [
            (data + b"  ")[start : start + size]
            for size in (2, 3, 4)
            for start in range(len(data))
        ]
        hashes = (
            int.from_bytes(ngram, "little") * _NGRAM_HASH_MULTIPLIERS[len(ngram)]
            for ngram in ngrams
            if b"  " not in ngram
        )
        buckets = [
            bucket for ngram_hash in hashes if (bucket := ngram_hash % 2**32 >> 18)
        ]
        margins = [
            min(max(sum(weights[buckets]) / (len(buckets) + 16), -1), 1)
            for weights in model.classifiers
        ]
        return [
            sum(
                weight * math.exp(-bit * margin)
                for weight, bit, margin in zip(weights, bits, margins)
            )
            for weights, bits in zip(model.bit_weights, model.code_words)
        ]

    rng = random.Random(5)
    texts = [
        generate_text(rng, lang, num_words)
        for lang in ALPHABETS
        for num_words in (1, 3, 30)
    ]
    for text, row in zip(texts, predict_languages(spark, model, texts), strict=True):
        best, second, *_ = ranked = sorted(zip(compute_losses(text), model.languages))
        assert (row.lang_pred, row.ambiguous) == (best[1], second[0] - best[0] <= 0.3)
        assert row.score == pytest.approx(
            1 / sum(math.exp(6 * (best[0] - loss)) for loss, _ in ranked), abs=1e-4
        )


def test_preserves_duplicate_rows_and_null_ids(spark, model):
    rows = [(doc_id, generate_text(random.Random(6), "el")) for doc_id in (1, 1, None)]
    predictions = identify_languages(table(spark, rows, TEXTS_SCHEMA), model).collect()
    assert [(row.doc_id, row.lang_pred) for row in predictions] == [
        (1, "el"),
        (1, "el"),
        (None, "el"),
    ]


def test_sample_corpus_held_out_accuracy(spark, corpus):
    langs = {row["doc_id"]: row["lang"] for row in corpus.rows("documents")}
    held_out = [
        row
        for row in collect_records(document_languages(spark, corpus.path))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in langs if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    assert (
        np.mean([row["lang_pred"] == langs[row["doc_id"]] for row in held_out]) > 0.99
    )
