import random
import sys
from hashlib import sha256

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import bpe
from barloom.llm.queries import TOKENIZER_FILE, token_round_trip
from tests.llm.support import TEXTS_SCHEMA, table
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'s",
    "'LL",
    "the",
    "ing",
    "aaa",
    "===",
    ".",
    ",",
    "12",
    "٣",
    "é",
    "語",
    "😀",
    "\0",
]
TEXT_FRAGMENTS += [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\u0301",
    "\u2028",
    "\u200b",
    "\u3000",
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return bpe.Tokenizer(tokenizer_dir / TOKENIZER_FILE)


@pytest.fixture(scope="module")
def shared(spark, tokenizer_dir):
    return bpe.broadcast_tokenizer(spark, tokenizer_dir / TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return tokenizers.Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))


def encode_with_reference(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(EDGE_CASE_TEXTS, min_size=1))
def test_encode_matches_reference(tokenizer, library, texts):
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]
    assert tokenizer.decode(encoded) == texts


@pytest.mark.parametrize("neighbour", ["a", "1", "\t"])
def test_pre_tokenization_matches_reference_for_every_character(
    tokenizer, library, neighbour
):
    _, pre_tokenize = tokenizer._splitters
    text = neighbour.join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    expected = [
        end - start for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert list(map(len, pre_tokenize(text))) == expected


def test_encode_matches_reference_for_concatenated_tokens(tokenizer, library):
    rng = random.Random(1)
    alpha_tokens = [token.decode() for token in tokenizer.tokens if token.isalpha()]
    texts = ["".join(rng.choices(alpha_tokens, k=6)) for _ in range(3000)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decode_matches_reference_for_arbitrary_ids(tokenizer, library, ids):
    assert tokenizer.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        library.decode(ids, skip_special_tokens=False)
    ]


def test_round_trips_edge_case_and_very_long_rows(spark, shared, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "ab" * 60_000),
        (5, "a b\n" * 700_000),
    ]
    result = (
        bpe.decode(bpe.encode(table(spark, rows, TEXTS_SCHEMA), shared), shared)
        .toArrow()
        .to_pylist()
    )
    assert [tuple(row.values()) for row in result] == [
        (doc_id, encode_with_reference(library, text), text or "")
        for doc_id, text in rows
    ]
    assert (
        bpe.decode(bpe.encode(table(spark, [], TEXTS_SCHEMA), shared), shared).count()
        == 0
    )


def test_decode_skips_null_and_unknown_ids(spark, shared):
    tokens_df = table(
        spark,
        [(1, None), (2, [None, -1, 64, 10**6])],
        "doc_id long, token_ids array<int>",
    )
    assert [row.text for row in bpe.decode(tokens_df, shared).collect()] == ["", "a"]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer(tokenizer_dir / "word_bpe_49k.json")


def test_sample_corpus_digests_match_reference(spark, corpus, library):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := encode_with_reference(library, row["text"])),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }
        for row in corpus.rows("documents")
    ]
    assert_rows_equal(token_round_trip(spark, corpus.path), expected, ["doc_id"])
