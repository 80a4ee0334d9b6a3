"""Convert Python values to Spark SQL literals."""


def number(value: float) -> str:
    """Return a double literal. Without the ``D`` suffix, Spark would parse ``0.1`` as a decimal."""
    return f"({float(value)!r}D)"


def text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
