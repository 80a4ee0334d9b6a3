"""SQL expressions for casting, rounding and formatting monetary amounts."""

PNL_DECIMALS = 6

_FULL_PRECISION_FORMAT = "0.0" + "#" * 339


def to_decimal(amount: str) -> str:
    """Cast the amount to a decimal with scale 6, so that sums do not depend on aggregation order."""
    return f"CAST({amount} AS DECIMAL(26, {PNL_DECIMALS}))"


def round_to_cents(amount: str) -> str:
    """Round the amount to six decimal places, then half-even to two, and cast it to double."""
    return f"double(bround({to_decimal(amount)}, 2))"


def format_two_decimals(amount: str) -> str:
    """Format the amount with exactly two decimal places, rounding half-even and avoiding negative zero."""
    return f"format_number(bround({amount}, 2) + 0D, '0.00')"


def format_min_decimals(amount: str) -> str:
    """Format the amount with as many decimal places as needed (at least one), without scientific notation."""
    return f"format_number({amount}, '{_FULL_PRECISION_FORMAT}')"
