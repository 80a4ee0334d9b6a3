import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import replace_random_words, random_words, table
from tests.support import collect_records, read_saved_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def run(spark, data_dir, documents, labels, schema=DOCUMENTS_SCHEMA):
    table(spark, documents, schema).write.parquet(str(data_dir / "documents.parquet"))
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return collect_records(
        corpus_pipeline.run(spark, str(data_dir), str(data_dir / "output"))
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    texts = [random_words(rng, 200) for _ in range(60)]
    # Documents 40 to 59 contain a synthetic toxic word; the last five are unlabelled.
    for words in texts[40:]:
        words[::25] = ["grumpf"] * 8
    texts += [
        texts[0],
        replace_random_words(rng, texts[1], 2),
        [*texts[2][:80], *random_words(rng, 150)],
        texts[3][50:120],
    ]
    texts = [" ".join(words) for words in texts] + [None, ""]
    documents = [
        (doc_id, text, None, "ab"[doc_id % 2], text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    documents += [documents[4], (None, "no id at all", None, None, None)]
    tokenized_rows = run(
        spark,
        tmp_path,
        documents,
        [(doc_id, int(doc_id >= 40)) for doc_id in range(55)],
    )

    *stage_outputs, _ = (
        read_saved_rows(spark, tmp_path / "output", name)
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        list(rows[0]) == table(spark, [], DOCUMENTS_SCHEMA).columns
        for rows in stage_outputs
    )
    clean, deduplicated, trimmed, mixed = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )
    assert clean == Counter([*range(40), *range(60, 66), 4, None])
    assert clean - deduplicated == Counter(
        [4, 60, 61]
    ) and deduplicated - trimmed == Counter([63])
    changed_rows = [
        row
        for row in stage_outputs[2]
        if row["doc_id"] and row["text"] != texts[row["doc_id"]]
    ]
    remaining_text = " ".join(texts[62].split()[80:])
    assert [
        (row["doc_id"], row["text"], row["n_chars"], row["passages"])
        for row in changed_rows
    ] == [(62, remaining_text, len(remaining_text), "extra")]
    words = Counter(
        row["source"] for row in stage_outputs[3] for _ in row["text"].split()
    )
    assert set(mixed) <= set(trimmed) and words["a"] / words["b"] == pytest.approx(
        5 / 2, rel=0.15
    )
    assert Counter((row["doc_id"], row["text"]) for row in tokenized_rows) == Counter(
        (row["doc_id"], row["text"]) for row in stage_outputs[3]
    )
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in tokenized_rows)


def test_processes_very_long_text_in_full_without_n_chars_column(
    spark, default_sizes, tmp_path
):
    words = random_words(random.Random(2), 200_000)
    rows = [
        (1, " ".join(words[-60:]), "a"),
        (2, " ".join(words), "a"),
        (3, " ".join(words[9:]), "a"),
    ]
    tokenized_rows = run(
        spark,
        tmp_path,
        rows,
        [(1, 0), (2, 0)],
        "doc_id long, text string, source string",
    )
    assert sorted((row["doc_id"], row["text"].split()) for row in tokenized_rows) == [
        (1, words[-60:]),
        (2, words[:-60]),
    ]


def test_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
