"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.parentheses import BalancedParentheses
from barloom.llm.prefix_trie import NODE_KEYS, with_ending_digests, build_prefix_trie
from tests.llm.plain import group_conversations, build_trie_nodes
from tests.llm.support import table
from tests.support import assert_rows_equal, collect_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 200), st.integers(0, 200)), max_size=30))
def test_balanced_parentheses_match_stack_reference(run_lengths):
    bits, depth = [True], 0
    for num_open, num_close in run_lengths:
        num_close = min(num_close, depth + num_open)
        bits = bits + [True] * num_open + [False] * num_close
        depth = depth + num_open - num_close
    bits += [False] * (depth + 1)
    stack, close_positions = [], {}
    for position, is_open in enumerate(bits):
        if is_open:
            stack.append(position)
        else:
            close_positions[stack.pop()] = position
    bits, positions = np.array(bits), np.arange(len(bits))
    tree = BalancedParentheses(bits)
    assert (
        dict(zip(positions[bits], tree.find_close(positions[bits]))) == close_positions
    )
    assert tree.rank_open(positions).tolist() == np.cumsum(bits).tolist()
    assert tree.rank_leaf(positions).tolist() == [0, *np.cumsum(bits[:-1] & ~bits[1:])]


def test_trie_matches_hand_computed_example(spark):
    texts = {
        7: ["hello", "hi"],
        3: ["hello", "hi", "bye"],
        5: ["hello", "yes?"],
        9: ["🙂"],
        8: ["🙂"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, messages in texts.items()
        for turn, text in enumerate(messages)
    ]
    trie = build_prefix_trie(table(spark, rows, TURNS_SCHEMA))
    assert sorted(map(tuple, trie.nodes.collect())) == [
        (3, 0, None, 5, 2, 3, 13),
        (3, 1, 3, 3, 2, 2, 12),
        (3, 2, 3, 2, 1, 1, 2),
        (3, 3, 3, 1, 0, 1, 0),
        (5, 2, 3, 1, 0, 1, 0),
        (8, 1, 3, 2, 0, 1, 1),
    ]
    terminal_nodes = {
        conv_id: (row.conv_id, row.depth)
        for row in trie.endings.collect()
        for conv_id in row.conv_ids
    }
    assert terminal_nodes == {7: (3, 2), 3: (3, 3), 5: (5, 2), 8: (8, 1), 9: (8, 1)}


@pytest.mark.parametrize("shard_turns", [1, 9, 10_000])
def test_trie_matches_brute_force_across_shard_sizes(spark, shard_turns):
    rng = random.Random(shard_turns)
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "user", "", None]),
            rng.choice(["a", "a", "ßß", "", None]),
        )
        for conv_id in rng.sample(range(-200, 2000), 300)
        for turn in range(rng.randrange(1, 6))
    ]
    rows += [
        (conv_id, turn, "user", "a")
        for conv_id in range(3000, 3200)
        for turn in range(2)
    ]
    rows += [
        (conv_id, turn, "user", "long")
        for conv_id in (4000, 4001)
        for turn in range(conv_id - 3850)
    ]
    rows += [
        (5000, None, "b", "z"),
        (5000, None, "a", "z"),
        (5001, 1, "a", "z"),
        (5001, 2, "b", "z"),
        *rows[:9],
    ]
    rows += [
        (5002, 0, "ab", "c"),
        (5003, 0, "a", "bc"),
        (5004, 0, "user", "x" * 3_000_000),
        (None, 0, "user", "a"),
    ]
    conversations_df = table(
        spark, [(6000,), (-999,), (-999,), (3000,), (None,)], "conv_id long"
    )
    trie = build_prefix_trie(
        table(spark, rows, TURNS_SCHEMA), conversations_df, shard_turns=shard_turns
    )
    assert_rows_equal(
        with_ending_digests(trie),
        build_trie_nodes({6000: [], -999: []} | group_conversations(rows)),
        NODE_KEYS,
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_duplicate_conversations_stay_split_across_shards(spark):
    rows = [(conv_id, 0, "system", "be brief") for conv_id in range(1000)]
    trie = build_prefix_trie(
        table(spark, rows, TURNS_SCHEMA),
        tokens="size(split(text, ' '))",
        shard_turns=50,
    )
    assert max(len(row.conv_ids) for row in trie.endings.collect()) <= 50
    assert sorted(map(tuple, trie.nodes.collect())) == [
        (0, 0, None, 1000, 1, 1, 1998),
        (0, 1, 0, 1000, 0, 1, 1998),
    ]


def test_empty_turns_table(spark):
    empty_df = table(spark, [], TURNS_SCHEMA)
    assert collect_records(with_ending_digests(build_prefix_trie(empty_df))) == []
    assert collect_records(
        with_ending_digests(
            build_prefix_trie(empty_df, table(spark, [(4,)], "conv_id long"))
        )
    ) == build_trie_nodes({4: []})
