"""Register additional experts in the consensus and compute the leave-one-out consensus for each expert."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.clock import SECONDS_PER_DAY, period_start, to_utc_date
from barloom.functions.literals import text
from barloom.functions.signals import consensus_exprs
from barloom.models.classifier import Classifier
from barloom.operators.bars import BAR_KEY, HISTORY_SERIES
from barloom.operators.consensus import PLUG_IN_WEIGHT, weighted_sum, with_weights
from barloom.operators.experts import GUARDIAN_RANK, Expert, validate_unique_ids
from barloom.operators.relational import (
    with_columns,
    newest,
    select_columns,
    union_by_name,
    aggregate_by,
)
from barloom.operators.series import as_of, last_non_null, window
from barloom.operators.votes import EXPERT_VOTE_SERIES, VOTE_KEY
from barloom.operators.windows import ZSCORE_SAMPLES, label_to_vote, build_live_windows
from barloom.rules import GUARDIAN_EXPERT, MOMENTUM_EXPERT, REGIMES, TradingRules
from barloom.session import materialize, get_shuffle_partitions
from barloom.sinks.folders import Folder
from barloom.sinks.output import Output

# Each symbol's experts are hashed into buckets (the ``bench`` column) of about this size,
# which limits how many times one task replicates a day's bars.
EXPERTS_PER_BUCKET = 32
BUCKET_DAY_KEY = ("symbol", "bench", "day")
RUN_KEY = ("symbol", "bench", "experto_id")


@dataclass(frozen=True)
class ModelExpert:
    """An expert backed by a saved z-score window model. It votes on every bar that completes a window."""

    experto_id: str
    model_dir: str
    rank: int = GUARDIAN_RANK + 1

    reads = ()

    def with_vote(self, bars: DataFrame, history: DataFrame, column: str) -> DataFrame:
        window_spec = ZSCORE_SAMPLES.window
        model = Classifier.load(
            Output(bars.sparkSession, self.model_dir), asdict(window_spec)
        )
        scored = model.score(build_live_windows(history, window_spec, pooled=True))
        return bars.join(
            select_columns(scored, *BAR_KEY, **{column: label_to_vote("predicted")}),
            list(BAR_KEY),
            "left",
        )


@dataclass(frozen=True)
class Seats:
    """Additional experts that vote on every bar alongside the momentum, guardian and plug-in experts.

    Each is likewise weighted by reputation, and is damped in a noisy market if it ranks before the guardian.
    """

    experts: Sequence[Expert | ModelExpert] = ()

    def __post_init__(self):
        validate_unique_ids(self.ids)

    def plus(self, *experts: Expert | ModelExpert) -> "Seats":
        return Seats((*self.experts, *experts))

    @property
    def ids(self) -> list[str]:
        return [
            MOMENTUM_EXPERT,
            GUARDIAN_EXPERT,
            *(expert.experto_id for expert in self.experts),
        ]

    @property
    def reads(self) -> list[str]:
        return [column for expert in self.experts for column in expert.reads]

    @property
    def terms(self) -> dict[str, Expert | ModelExpert]:
        """Map each weighted-vote column name to its expert, in rank order."""
        ranked = sorted(self.experts, key=lambda expert: expert.rank)
        return {f"term_{index}": expert for index, expert in enumerate(ranked)}

    def with_terms(
        self, bars: DataFrame, history: DataFrame, weights: DataFrame
    ) -> DataFrame:
        """Add the weighted-vote columns in ``terms``, treating null votes as neutral."""
        if not self.experts:
            return bars
        for term, expert in self.terms.items():
            bars = expert.with_vote(bars, history, term)
        weight_columns = {
            f"{term}_weight": expert.experto_id for term, expert in self.terms.items()
        }
        weighted_votes = {
            term: f"coalesce({term}, 0) * {term}_weight" for term in self.terms
        }
        return with_columns(
            with_weights(bars, weights, **weight_columns), **weighted_votes
        ).drop(*weight_columns)

    def weighted_sum(self, rules: TradingRules, *extra_terms: str) -> str:
        """Build the weighted-sum SQL over ``with_terms`` output, adding ``extra_terms`` after the guardian."""
        if rules.vote_lag and (self.experts or extra_terms):
            raise ValueError(
                "Seated experts vote on the bar itself; vote_lag is for the standard panel"
            )
        damped_terms = [
            term for term, expert in self.terms.items() if expert.rank < GUARDIAN_RANK
        ]
        return weighted_sum(
            rules,
            damped_terms,
            [*extra_terms, *(term for term in self.terms if term not in damped_terms)],
        )


EMPTY_SEATS = Seats()


def read_experts(spark: SparkSession, path: str) -> list[Expert | ModelExpert]:
    """Read experts from a JSON array of objects with the fields of ``Expert`` or ``ModelExpert``."""
    folder, _, filename = path.rpartition("/")
    entries = json.loads(Folder(spark, folder or ".").read_text(filename))
    return [
        ModelExpert(**entry) if "model_dir" in entry else Expert(**entry)
        for entry in entries
    ]


def compute_leave_one_out_consensus(
    consensus: DataFrame,
    votes: DataFrame,
    weights: DataFrame,
    seats: Seats,
    rules: TradingRules,
    *columns: str,
) -> DataFrame:
    """Return one row per bar and expert of its symbol, with ``columns`` and the consensus excluding that ``experto_id``.

    A plug-in in the final ``votes`` is included for a symbol if its vote is in effect on any of its bars.
    Its term is subtracted from the plug-in sum, which avoids re-aggregating the other votes.
    The result is partitioned by ``BUCKET_DAY_KEY``, and no row depends on votes after its ``day``.
    """
    expert_keys = list(EXPERT_VOTE_SERIES.keys)
    symbols = aggregate_by(consensus, ["symbol"], last_ts="max(bar_ts)")
    plug_ins = (
        aggregate_by(votes, expert_keys, first_ts="min(bar_ts)")
        .join(symbols, "symbol")
        .filter("first_ts <= last_ts")
    )
    registered_experts = select_columns(
        symbols,
        "symbol",
        experto_id=f"explode(array({', '.join(map(text, seats.ids))}))",
    )
    experts = materialize(
        registered_experts.union(plug_ins.select(expert_keys)).distinct()
    )

    expert_id_by_term = {
        "momentum_weight": MOMENTUM_EXPERT,
        "guardian_weight": GUARDIAN_EXPERT,
    }
    expert_id_by_term |= {
        term: expert.experto_id for term, expert in seats.terms.items()
    }
    output_columns = list(dict.fromkeys([*BAR_KEY, "day", "regime_id", *columns]))
    # Each bar only needs the plug-in sum for its own regime.
    ballot_fields = (
        "ballot.momentum",
        "ballot.is_stable",
        "ballot.standing[regime_id] AS standing",
    )
    expert_bars = _join_expert_votes(
        select_columns(consensus, *output_columns, *ballot_fields, *expert_id_by_term),
        votes,
        experts,
    )
    expert_bars = select_columns(expert_bars, "*", regime="string(regime_id)").join(
        weights, ["regime", "experto_id"], "left"
    )
    is_stable = f"is_stable OR experto_id = {text(GUARDIAN_EXPERT)}"
    masked = with_columns(
        expert_bars,
        ballot=f"struct(momentum, {is_stable} AS is_stable, array_repeat(standing, {len(REGIMES)}) AS standing)",
        **{
            term: f"IF(experto_id = {text(expert_id)}, 0D, {term})"
            for term, expert_id in expert_id_by_term.items()
        },
    )
    plug_in_offset = f"-coalesce(own_vote, 0) * coalesce({PLUG_IN_WEIGHT}, 1D)"
    return select_columns(
        masked,
        *output_columns,
        "bench",
        "experto_id",
        **consensus_exprs(seats.weighted_sum(rules, plug_in_offset)),
    )


def _join_expert_votes(
    bars: DataFrame, votes: DataFrame, experts: DataFrame
) -> DataFrame:
    """Return one row per bar and expert of its symbol, with the expert's bucket (``bench``) and as-of ``own_vote``.

    Each bar is shuffled once per bucket, then replicated per expert in the task that holds that day's votes.
    The only state the task needs from earlier days is each expert's vote at the start of the day.
    """
    votes = select_columns(votes, *VOTE_KEY, "voto", day=to_utc_date("bar_ts"))
    days = aggregate_by(
        bars,
        HISTORY_SERIES.slice_keys,
        bar_ts=period_start("min(bar_ts)", SECONDS_PER_DAY),
    )
    expert_days = days.join(experts, "symbol")
    closing_votes = newest(votes, EXPERT_VOTE_SERIES.slice_keys, "bar_ts")
    opening_votes = as_of(
        expert_days,
        closing_votes,
        EXPERT_VOTE_SERIES.keys,
        "bar_ts",
        strict=True,
        opening_vote=last_non_null("voto"),
    )
    opening_votes = materialize(
        select_columns(
            opening_votes, *EXPERT_VOTE_SERIES.slice_keys, voto="opening_vote"
        )
    )

    # A saved table has size statistics, so Spark can broadcast it when small and avoid shuffling the bars.
    bucket_counts = aggregate_by(
        experts, ["symbol"], benches=f"ceil(count(*) / {EXPERTS_PER_BUCKET})"
    )
    multi_bucket_symbols = Output(bars.sparkSession).save(
        "crowded", bucket_counts.filter("benches > 1")
    )

    def repartition_by_bucket(
        rows: DataFrame, bucket_expr: str = "pmod(hash(experto_id), benches)"
    ) -> DataFrame:
        rows = select_columns(
            rows.join(multi_bucket_symbols, "symbol", "left").fillna({"benches": 1}),
            *rows.columns,
            bench=bucket_expr,
        )
        # The bars fan out after the shuffle, so fix the partition count to prevent AQE from coalescing by size.
        return rows.repartition(
            get_shuffle_partitions(rows.sparkSession), *BUCKET_DAY_KEY
        )

    replicated_bars = repartition_by_bucket(bars, "explode(sequence(0, benches - 1))")
    replicated_bars = replicated_bars.join(
        repartition_by_bucket(opening_votes.drop("voto")).hint("shuffle_hash"),
        list(BUCKET_DAY_KEY),
    )
    # Opening votes have a null timestamp and sort first. Bars have a null vote and sort after votes at the same time.
    timeline = union_by_name(
        replicated_bars,
        repartition_by_bucket(
            union_by_name(votes, opening_votes.filter("voto IS NOT NULL"))
        ),
    )
    running_window = f"OVER ({window((*RUN_KEY, 'day'), 'bar_ts, voto NULLS LAST')} ROWS UNBOUNDED PRECEDING)"
    return (
        select_columns(timeline, "*", own_vote=f"last(voto, true) {running_window}")
        .filter("voto IS NULL")
        .drop("voto")
    )
