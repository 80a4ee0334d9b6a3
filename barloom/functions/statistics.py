"""SQL expressions for basic statistics."""

from barloom.functions.literals import number

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_quantiles(value: str, *probabilities: float) -> str:
    """Aggregate to an array of approximate quantiles using a mergeable sketch. Results are actual input values."""
    return f"percentile_approx({value}, array({', '.join(map(number, probabilities))}), {QUANTILE_ACCURACY})"


def argmax(values: str) -> str:
    """Return the zero-based index of an array's maximum. Ties resolve to the lowest index."""
    return f"int(array_position({values}, array_max({values})) - 1)"
