import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.components import connected_components
from barloom.llm.kernels import map_batches
from barloom.llm.parcels import MESSAGE_SCHEMA, Exchange
from barloom.llm.tiles import map_tiles
from barloom.llm.words import Words
from barloom.operators.graphs import find_local_roots
from tests.llm.support import smallest_reachable, table


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbé\x00\x85 \t\n\x0b\r", max_size=40), min_size=1)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected_words = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a"))
        for text in texts
    ]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected_words]
    pairs = set(
        zip(
            (word for doc_words in expected_words for word in doc_words),
            words.hashes().tolist(),
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_roots_match_reference(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(enumerate(find_local_roots(20, src, dst))) == smallest_reachable(
        range(20), edges
    )


def test_connected_components_on_long_paths_and_large_star(spark):
    nodes = random.Random(1).sample(range(-500, 500), 700)
    edges = [
        *pairwise(nodes[:150]),
        *pairwise(sorted(nodes[150:300])),
        *((nodes[300], leaf) for leaf in nodes[300:]),
    ]
    actual = dict(
        connected_components(table(spark, edges * 2, "a long, b long")).collect()
    )
    assert actual == {
        node: root
        for node, root in smallest_reachable(nodes, edges).items()
        if node != root
    }


def test_tiles_have_bounded_size_and_cover_each_candidate_pair_once(spark):
    members = [(0, member, member >= 30, 1 / 16) for member in range(200)] + [
        (7, 7, False, 9.0),
        (7, 8, True, 9.0),
    ]
    members = table(
        spark, members, "leader long, id long, passive boolean, weight double"
    )

    def list_pairs(tile):
        left_idx, right_idx = tile.pairs(
            np.ones((len(tile.left), len(tile.right)), dtype=bool)
        )
        return (
            tile["leader"][left_idx],
            tile["id"][left_idx],
            tile["id"][right_idx],
            np.full(len(left_idx), tile.rows.num_rows),
        )

    members = members.select("leader", "id", "passive", "weight")
    actual = map_tiles(
        members,
        spark.range(200),
        list_pairs,
        "leader long, a long, b long, tile_rows long",
    ).collect()
    expected = [(0, a, b) for a, b in combinations(range(200), 2) if a < 30] + [
        (7, 7, 8)
    ]
    assert Counter((row.leader, *sorted((row.a, row.b))) for row in actual) == Counter(
        expected
    )
    assert max(row.tile_rows for row in actual) <= 3 * 16


@pytest.mark.parametrize(
    "exchange", [Exchange(11), Exchange(11, fan_out=3)], ids=["one hop", "three hops"]
)
def test_exchange_routes_every_record_to_its_destination(spark, exchange):
    def send(batches):
        for batch in batches:
            destinations, values = (column.to_numpy() for column in batch.columns)
            messages = exchange.parcels(
                "label", int(destinations[0]), destinations, values, 0 * values
            )
            assert len(messages[0]) <= exchange.fan_out
            yield messages

    def receive(node, inbox):
        yield np.full(inbox["label"].shape[1], node), *inbox["label"]

    records_df = spark.range(500).selectExpr("id % 11 AS to", "xxhash64(id) AS value")
    received_df = exchange.deliver(
        map_batches(records_df, send, MESSAGE_SCHEMA),
        receive,
        "node long, to long, a long, b long",
    )
    assert sorted(map(tuple, received_df.collect())) == sorted(
        (dst, dst, value, 0) for dst, value in records_df.collect()
    )
