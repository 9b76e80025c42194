"""Comparing, parsing and formatting numbers."""

# An ASCII decimal number with optional sign, fraction, exponent and surrounding spaces.
_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def round_for_comparison(value: str) -> str:
    """Round off floating-point error before ranking a double or comparing it to a threshold.

    The least significant digits depend on the order in which partitions are summed. Without
    rounding, a mean of exactly 95 would be a breach on some runs and not on others.
    """
    return f"round({value}, 9)"


def parse_number(text: str) -> str:
    """Parse text as a finite double, or null. A plain cast would accept 'NaN', 'inf' and '1d'."""
    number = f"try_cast({text} AS DOUBLE)"
    is_finite = f"abs({number}) < double('Infinity')"
    return (
        f"CASE WHEN {text} RLIKE r'{_DECIMAL_NUMBER}' AND {is_finite} THEN {number} END"
    )


def format_percent(value: str) -> str:
    """Format a percentage like '94.0%'. Rounds half away from zero; zero has no sign."""
    return f"format_string('%.1f%%', round({round_for_comparison(value)}, 1))"


def format_currency(value: str) -> str:
    """Format an amount like '$1,234.50' or '-$0.75'. Ties round away from zero; 0 has no sign."""
    amount = f"round({round_for_comparison(value)}, 2)"
    return f"concat(if({amount} < 0, '-$', '$'), format_string('%,.2f', abs({amount})))"
