import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barloom.llm.mixing import apply_mix, apportion, plan_mix, round_robin_weights
from barloom.llm.queries import source_mix
from barloom.llm.queries_sql import WORD_COUNTS_BY_SOURCE_SQL
from tests.llm.support import table
from tests.support import assert_rows_equal, group_rows, pick_columns, collect_records

SIZES_SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes):
    """Compute per-source targets, capping each at three times its source size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, capped = {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(names)
    }, {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(plan):
    rows_by_source = group_rows(plan, "source")
    targets = reference_targets(
        {
            source: sum(row["size"] for row in rows)
            for source, rows in rows_by_source.items()
        }
    )
    for source, rows in rows_by_source.items():
        assert [row["target"] for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        assert sum(row["taken"] for row in rows) == pytest.approx(
            targets[source], rel=0.01, abs=1
        )
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in plan)


def test_apportion_matches_sequential_sainte_lague(spark):
    rng, parties, expected = random.Random(1), [], {}
    for election in range(40):
        votes = [
            rng.choice((0, 7, 7, 21, rng.randrange(1000)))
            for _ in range(rng.randrange(12))
        ] + [1]
        total_seats, seats = rng.choice((0, 1, 5, 300)), [0] * len(votes)
        for _ in range(total_seats):
            seats[
                max(
                    range(len(votes)),
                    key=lambda party: votes[party] / (2 * seats[party] + 1),
                )
            ] += 1
        parties += [
            (election, party, party_votes, total_seats)
            for party, party_votes in enumerate(votes)
        ]
        expected |= {
            (election, party): party_seats for party, party_seats in enumerate(seats)
        }
    parties_df = table(
        spark, parties, "election int, party int, votes long, house long"
    )
    result = apportion(
        parties_df, "party", "votes", "house", within=["election"]
    ).collect()
    assert {(row.election, row.party): row.seats for row in result} == expected


def test_sources_meet_targets_across_shards(spark):
    rng = random.Random(2)
    sources = ["hot"] * 900 + ["Zed"] * 4 + ["é", "a", None] * 200 + ["tiny"]
    rows = [
        (doc_id, source, rng.randrange(400)) for doc_id, source in enumerate(sources)
    ]
    rows += [
        (5000, "hot", 100_000),
        (5001, "empty", 0),
        (5002, "a", None),
        (None, "a", 5),
        rows[0],
    ]
    documents_df = table(spark, rows, SIZES_SCHEMA)

    def collect_plan(df, seed):
        return collect_records(
            plan_mix(df, round_robin_weights(5, 2, 1), shard_rows=64, seed=seed)
        )

    baseline = collect_plan(documents_df, 1)
    assert len(baseline) == len(rows)
    assert_meets_targets(baseline)
    assert sum(
        row["taken"] % row["size"] > 0 for row in baseline if row["size"]
    ) <= 2 * (len(rows) // 64 + 7)
    assert sorted(map(str, baseline)) == sorted(
        map(str, collect_plan(documents_df.repartition(5), 1))
    )
    assert sorted(map(str, baseline)) != sorted(map(str, collect_plan(documents_df, 2)))


@pytest.mark.usefixtures("without_broadcasts")
def test_apply_mix_upsamples_whole_documents(spark):
    rows = [(doc_id, "big", 10) for doc_id in range(7)] + [
        (7, "small", 10),
        (None, "small", 10),
        (9, "unwanted", 10),
    ]
    documents_df = table(spark, rows, SIZES_SCHEMA)
    mixed_df = apply_mix(
        documents_df,
        plan_mix(
            documents_df,
            F.expr("CASE source WHEN 'big' THEN 1 WHEN 'small' THEN 9 END"),
        ),
    )
    assert mixed_df.columns == documents_df.columns
    assert Counter(row.source for row in mixed_df.collect()) == {"big": 4, "small": 6}


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "a", 0)]])
def test_empty_or_zero_size_input(spark, rows):
    plan = plan_mix(table(spark, rows, SIZES_SCHEMA), round_robin_weights(1)).collect()
    assert [(row.target, row.taken, row.copies) for row in plan] == [(0, 0, 0)] * len(
        rows
    )


def test_sample_corpus_mix_meets_targets(spark, corpus):
    plan = collect_records(source_mix(spark, corpus.path))
    assert_meets_targets(plan)
    sizes = [pick_columns(row, "doc_id", "size", "source_size") for row in plan]
    assert_rows_equal(sizes, corpus.sql(WORD_COUNTS_BY_SOURCE_SQL), ["doc_id"])
