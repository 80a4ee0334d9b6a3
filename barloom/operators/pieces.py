"""Run a state machine over groups of any length, in chunks of bounded size.

A chunk can be folded once its entry state is known. A propagation pass derives the entry states from
one summary row per chunk. It can determine a chunk's exit state exactly in two cases:

* ``glides`` can fast-forward the state: the summary proves that nothing closes and gives the exit state.
* The chunk has already been folded from an equivalent entry state.

Otherwise propagation continues with a speculative state, and all unresolved chunks are folded in parallel
before the next pass. A close resets the state, so most speculative states turn out to be correct. Each pass
resolves at least the first unresolved chunk of every group, and passes repeat until all are resolved.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from barloom.operators.groups import FOLD_ENTRY, FOLD_STATE, fold_rows
from barloom.operators.relational import with_columns, select_columns, aggregate_by
from barloom.session import materialize

SLICES_PER_CHUNK = 16
CHUNK_ID = f"slice DIV {SLICES_PER_CHUNK}"


class ChunkStatePropagator:
    """Propagates state through one group's chunk summaries."""

    def __init__(self, state_factory: Callable, settings: tuple):
        self.new_state = state_factory
        self.settings = settings
        self.state = None

    def step(
        self, is_last: bool, cached_entry: str | None, cached_exit: str | None, *summary
    ) -> tuple:
        """Return the chunk's entry state and whether the chunk must be folded to determine its exit state."""
        entry_state = None if self.state is None else json.dumps(vars(self.state))
        if is_last or (entry_state and self.state.glides(*self.settings, *summary)):
            return entry_state, False
        is_resolved = (
            cached_exit is not None
            and self._load(cached_entry).identity()
            == self._load(entry_state).identity()
        )
        self.state = self._load(cached_exit)
        return entry_state, not is_resolved

    def _load(self, state_json: str | None):
        state = self.new_state()
        vars(state).update(json.loads(state_json or "{}"))
        return state


def fold_in_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    fold: Callable[[DataFrame, Sequence[str]], DataFrame],
    state_factory: Callable,
    summary_exprs: Mapping[str, str],
    settings: tuple = (),
) -> DataFrame:
    """Compute ``fold(rows, keys)``, a resumable ``fold_rows``, in chunks identified by the ``piece`` column.

    The state's ``glides`` method takes ``settings`` and a chunk's ``summary_exprs`` aggregates,
    and advances the state only if it returns true. States with equal ``identity()`` must behave
    identically at the same point in a group. ``rows`` is read multiple times.
    """
    chunk_keys = [*keys, "piece"]
    chunks = aggregate_by(rows, chunk_keys, starts_at=f"min({order})", **summary_exprs)
    chunks = select_columns(
        chunks,
        "*",
        is_last=f"piece = max(piece) OVER (PARTITION BY {', '.join(keys)})",
        is_only=f"count(*) OVER (PARTITION BY {', '.join(keys)}) = 1",
        tried_entry="string(NULL)",
        tried_exit="string(NULL)",
    ).filter("NOT is_only")

    def fold_from_entry_states(entry_states: DataFrame, join_type: str) -> DataFrame:
        joined_df = rows.join(
            entry_states.select(*chunk_keys, "starts_at", "entry"),
            chunk_keys,
            join_type,
        )
        entry_exprs = {FOLD_ENTRY: f"IF({order} = starts_at, entry, NULL)"}
        return fold(select_columns(joined_df, *rows.columns, **entry_exprs), chunk_keys)

    inputs = ("is_last", "tried_entry", "tried_exit", *summary_exprs)
    while True:
        propagator_factory = partial(ChunkStatePropagator, state_factory, settings)
        propagated_df = materialize(
            fold_rows(
                chunks,
                keys,
                "piece",
                propagator_factory,
                inputs,
                "entry string, is_open boolean",
            )
        )
        if propagated_df.filter("is_open").isEmpty():
            return fold_from_entry_states(propagated_df, "left")
        exit_states = aggregate_by(
            fold_from_entry_states(propagated_df.filter("is_open"), "inner"),
            chunk_keys,
            exit=f"max_by({FOLD_STATE}, {order})",
        )
        update_exprs = {
            "tried_entry": "IF(is_open, entry, tried_entry)",
            "tried_exit": "coalesce(exit, tried_exit)",
        }
        chunks = with_columns(
            propagated_df.join(exit_states, chunk_keys, "left"), **update_exprs
        ).select(*chunks.columns)
