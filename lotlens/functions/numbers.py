"""SQL expressions for precision-sensitive arithmetic, where the last digit can determine whether a wafer passes."""

METRIC_DECIMAL_PLACES = 5


def rounded(value: str, places: int = METRIC_DECIMAL_PLACES) -> str:
    """Return SQL that rounds half to even in double precision and normalizes negative zero.

    Spark's `round` and `bround` use the decimal representation of a double, so they break many ties differently.
    """
    return f"(rint(({value}) * 1e{places}) / 1e{places} + 0D)"


def share(numerator: str, denominator: str) -> str:
    """Return SQL for `numerator / denominator`, defaulting to 0 when the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def double(value: float) -> str:
    """Format a value as an exact double literal so that Spark does not parse it as a decimal."""
    return f"{float(value)!r}D"
