"""Tests for the Merkle manifest. The documents and their modifications are synthetic."""

import random

import pytest

from barloom.llm.manifest import (
    MerkleLayout,
    Manifest,
    audit_dataset,
    build_manifest,
    find_unlisted_documents,
)
from barloom.llm.midstates import MidstateTree, compute_root
from barloom.sinks.output import Output
from tests.llm.plain import build_audited_manifest, build_merkle_tree, sha256_hex
from tests.llm.support import table
from tests.support import collect_records

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def document(doc_id, source="web", text="one\ntwo", lang="en"):
    return {
        "doc_id": doc_id,
        "source": source,
        "lang": lang,
        "n_chars": text and len(text) or None,
        "text": text,
    }


def make_documents_df(spark, rows):
    return table(spark, (row.values() for row in rows), DOCUMENTS_SCHEMA)


def assert_same_entries(actual_df, expected):
    assert sorted(collect_records(actual_df), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 28])
def test_root_after_leaf_replacement_matches_rebuilt_tree(leaves):
    digests = [sha256_hex(str(index)) for index in range(leaves)]
    tree = MidstateTree([digest.encode() for digest in digests], 3)
    assert tree.top.decode() == build_merkle_tree(digests)[0]
    for leaf in range(leaves):
        # The cached hash midstates already include the left siblings, so they are not rehashed.
        path = [step._replace(left=None) for step in tree.path(leaf)]
        expected_root, _ = build_merkle_tree(
            [*digests[:leaf], sha256_hex("new"), *digests[leaf + 1 :]]
        )
        assert compute_root(sha256_hex("new").encode(), path).decode() == expected_root


def test_single_row_root_equals_leaf_hash(spark):
    documents_df = make_documents_df(spark, [document(-12, None, "né", "")])
    (entry,) = collect_records(
        audit_dataset(build_manifest(documents_df), documents_df)
    )
    assert (
        entry["leaf"]
        == entry["subroot"]
        == entry["root"]
        == entry["folded_root"]
        == sha256_hex("3:-12-0:1:23:né")
    )
    assert entry["proof"] == [] and entry["verified"]


@pytest.mark.parametrize(
    "layout",
    [MerkleLayout(tile_height=1), MerkleLayout(arity=2, tile_height=3), MerkleLayout()],
)
def test_proofs_match_brute_force_across_layouts(spark, layout):
    rng = random.Random(1)
    source_counts = {
        None: 4,
        "": 1,
        "Z": 3,
        "a": 9,
        "hot": 82,
        "é": 10,
        "￮": 2,
        "🙂": 27,
    }
    ids = iter(rng.sample(range(-99, 999), sum(source_counts.values())))
    texts = ["one\ntwo", "plain", "", None, "ü\n" * 100_000]
    rows = [
        document(next(ids), source, rng.choice(texts))
        for source, count in source_counts.items()
        for _ in range(count)
    ]
    rows += [
        rows[20],
        rows[20],
        document(None, "a", "first"),
        document(None, "a", "second", None),
    ]

    def tamper_with(row):
        return [row, row | {"text": "changed"}, row | {"source": "moved"}, None][
            (row["doc_id"] or 0) % 4
        ]

    tampered_df = make_documents_df(spark, filter(None, map(tamper_with, rows)))
    assert_same_entries(
        audit_dataset(
            build_manifest(make_documents_df(spark, rows), layout), tampered_df
        ),
        build_audited_manifest(rows, tamper_with, layout.arity),
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_saved_manifest_detects_changed_and_added_rows(spark, tmp_path):
    rows = [document(doc_id, "ab"[doc_id % 2]) for doc_id in range(20)]
    build_manifest(make_documents_df(spark, rows)).save(Output(spark, str(tmp_path)))
    manifest = Manifest.load(Output(spark, str(tmp_path)))
    tampered_df = make_documents_df(
        spark, [*rows[:19], document(19, "b", "onetwo"), document(20)]
    )
    assert [
        row["doc_id"]
        for row in collect_records(audit_dataset(manifest, tampered_df))
        if not row["verified"]
    ] == [19]
    assert sorted(
        row.doc_id for row in find_unlisted_documents(manifest, tampered_df).collect()
    ) == [19, 20]


def test_empty_manifest_has_no_root(spark):
    manifest = build_manifest(make_documents_df(spark, []))
    assert (
        manifest.root is None
        and collect_records(
            audit_dataset(manifest, make_documents_df(spark, [document(1)]))
        )
        == []
    )
