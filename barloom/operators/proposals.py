"""Generate threshold search trials per symbol. Each trial depends only on the seed, the symbol and earlier scores."""

from pyspark.sql import DataFrame

from barloom.functions.literals import number, text
from barloom.operators.relational import select_columns, aggregate_by, top

# Inclusive lower and upper bounds for each parameter.
SEARCH_SPACE = {
    "umbral_disparo": (0.70, 0.95),
    "umbral_cierre": (-0.2, 0.4),
    "tp_cluster": (200, 800),
    "trailing_pct": (0.65, 0.85),
    "max_ordenes": (5, 25),
}
NUM_PARENTS = 10


def sample_uniform_trials(symbols: DataFrame, trial_ids: range, seed: int) -> DataFrame:
    """Sample trials uniformly from the search space."""
    param_exprs = {
        name: f"{number(low)} + {number(high - low)} * {_random_uniform(seed, name)}"
        for name, (low, high) in SEARCH_SPACE.items()
    }
    return _clip_to_search_space(_explode_trial_ids(symbols, trial_ids), param_exprs)


def mutate_best_trials(
    scored_trials: DataFrame, trial_ids: range, mutation_scale: float, seed: int
) -> DataFrame:
    """Generate trials by perturbing each parameter of a top-scoring trial by at most ``mutation_scale`` times its range."""
    best_trials = top(
        scored_trials, ["symbol"], "efficiency DESC, trial_id", NUM_PARENTS
    )
    parents_expr = f"sort_array(collect_list(struct(place, {', '.join(SEARCH_SPACE)})))"
    trials = _explode_trial_ids(
        aggregate_by(best_trials, ["symbol"], parents=parents_expr), trial_ids
    )
    param_exprs = {
        name: f"parent.{name} + {number(mutation_scale * (high - low))} * (2 * {_random_uniform(seed, name)} - 1)"
        for name, (low, high) in SEARCH_SPACE.items()
    }
    return _clip_to_search_space(
        select_columns(trials, "*", parent="parents[trial_id % size(parents)]"),
        param_exprs,
    )


def _explode_trial_ids(rows: DataFrame, trial_ids: range) -> DataFrame:
    return select_columns(
        rows, "*", trial_id=f"explode(sequence({trial_ids[0]}, {trial_ids[-1]}))"
    )


def _random_uniform(seed: int, param_name: str) -> str:
    """Return a SQL expression for a deterministic pseudo-random number in [0, 1]."""
    return f"(pmod(xxhash64(bigint({seed}), symbol, trial_id, {text(param_name)}), 1000001) / 1e6D)"


def _clip_to_search_space(trials: DataFrame, param_exprs: dict[str, str]) -> DataFrame:
    clipped_exprs = {
        name: f"least(greatest({param_exprs[name]}, {number(low)}), {number(high)})"
        for name, (low, high) in SEARCH_SPACE.items()
    }
    clipped_exprs["max_ordenes"] = f"int(rint({clipped_exprs['max_ordenes']}))"
    return select_columns(trials, "symbol", "trial_id", **clipped_exprs)
