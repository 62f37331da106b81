"""Numeric helpers for provider values, which may be quoted, unquoted, space-padded or non-numeric."""

# Decimal or scientific notation. A plain cast would also accept "NaN", "Infinity", "1d" and "0x1p3".
_NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

# The smallest double has this many fractional digits.
_MAX_FRACTION_DIGITS = 325


def finite_or_null(value: str) -> str:
    """Replace infinite and NaN doubles with null. Modulo infinity maps both to NaN and preserves finite values."""
    return f"nanvl(({value}) % double('inf'), NULL)"


def number(text: str) -> str:
    """Parse `text` as a finite double."""
    return f"IF(rlike({text}, r'{_NUMBER_PATTERN}'), {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def whole_number(text: str) -> str:
    """Parse `text` as a bigint, truncating toward zero; null on 64-bit overflow.

    Integers are cast directly rather than through a double, so 64-bit ids do not lose precision.
    """
    as_double = f"try_cast({text} AS double)"
    truncated = f"bigint(IF(abs({as_double}) < pow(2, 63), {as_double}, NULL))"
    return f"IF(rlike({text}, r'{_NUMBER_PATTERN}'), coalesce(try_cast({text} AS bigint), {truncated}), NULL)"


def duration_seconds(text: str) -> str:
    """Parse a duration or UTC offset such as "95.600s" or "-18000s" into whole seconds."""
    return whole_number(f"trim(TRAILING 's' FROM {text})")


def times_power_of_ten(mantissa: str, exponent: str) -> str:
    """Compute mantissa * 10^exponent. The power is parsed from a string because `pow` is off by one ULP at -5."""
    return f"(({mantissa}) * try_cast(concat('1e', {exponent}) AS double))"


def round_to_tenth(value: str) -> str:
    """Round to one decimal place, half away from zero, using the binary value rather than its decimal string."""
    return f"(round(({value}) * 10) / 10)"


def format_decimal(value: str) -> str:
    """Format `value` as the shortest decimal that round-trips, with a fraction and no exponent, e.g. 68250.0."""
    return f"format_number({value}, concat('0.0', repeat('#', {_MAX_FRACTION_DIGITS})))"


def array_median(values: str) -> str:
    """Compute the exact median of a small array that contains no nulls."""
    lower, upper = (
        f"get(sort_array({values}), shiftright(size({values}) - {offset}, 1))"
        for offset in (1, 0)
    )
    return f"(({lower} + {upper}) / 2)"
