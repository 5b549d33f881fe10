"""Parse numbers published by statistical offices, with dots as thousands separators and various missing-value tokens.

Strings are validated with a regex before casting, because Spark's casts accept more than digits
('nan', '1d') and incur the cost of an exception for every value they reject.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.functions.text import (
    WHITESPACE_PATTERN,
    WHITESPACE_CHARS,
    ColumnOrName,
    as_column,
    strip,
)

# Tokens that represent a missing count after dots and whitespace are removed.
MISSING_TOKENS = ("", "nan", "None")
# Separators that are ignored at any position in a count and in a measure, respectively.
_COUNT_SEPARATOR_PATTERN = rf"[.{WHITESPACE_PATTERN}]*+"
_MEASURE_SEPARATOR_PATTERN = r"\.*+"


def _digits_pattern(sep_pattern: str, max_digits: int) -> str:
    return rf"{sep_pattern}[+-]?(?:{sep_pattern}[0-9]){{1,{max_digits}}}+{sep_pattern}"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{WHITESPACE_PATTERN}*+{pattern}{WHITESPACE_PATTERN}*+\z"


def _parse_dotted_integer(
    text: ColumnOrName, sep_pattern: str, max_digits: int
) -> Column:
    """Parse an integer, ignoring separators. The common case of only digits and dots is about twice as fast."""
    text = as_column(text)
    return (
        F.when(
            text.rlike(rf"\A[0-9][0-9.]{{0,{max_digits - 1}}}\z"),
            F.replace(text, F.lit(".")),
        )
        .when(
            text.rlike(_anchor_pattern(_digits_pattern(sep_pattern, max_digits))),
            F.translate(text, "." + WHITESPACE_CHARS, ""),
        )
        .cast("long")
    )


def parse_count(text: ColumnOrName) -> Column:
    """Parse an integer of up to 18 digits, ignoring dots and whitespace ('2.467', '1 234'). Return null if invalid."""
    return _parse_dotted_integer(text, _COUNT_SEPARATOR_PATTERN, 18)


def are_plain_counts(*cols: ColumnOrName) -> Column:
    """Run a fast, single-regex check that every column is a valid or missing count. False is inconclusive."""
    concatenated = F.concat_ws(";", *(F.coalesce(text, F.lit("")) for text in cols))
    return concatenated.rlike(r"\A" + ";".join(["[0-9.]{0,18}+"] * len(cols)) + r"\z")


def is_missing_count(text: ColumnOrName) -> Column:
    """Check whether the text is null or a missing-value token such as '', '..' or 'nan'."""
    tokens_pattern = "|".join(
        _COUNT_SEPARATOR_PATTERN.join(token) for token in MISSING_TOKENS
    )
    return F.coalesce(
        F.rlike(
            text,
            F.lit(
                rf"\A{_COUNT_SEPARATOR_PATTERN}(?:{tokens_pattern}){_COUNT_SEPARATOR_PATTERN}\z"
            ),
        ),
        F.lit(True),
    )


def is_unreadable_count(
    text: ColumnOrName, parsed: ColumnOrName | None = None
) -> Column:
    """Check whether the text is neither a valid count nor missing. Pass `parsed` to reuse a `parse_count` result."""
    return F.isnull(
        parse_count(text) if parsed is None else parsed
    ) & ~is_missing_count(text)


def require_count(text: ColumnOrName) -> Column:
    """Parse like `parse_count`, but raise on malformed text, for jobs that must fail rather than quarantine it."""
    parse_error = F.raise_error(F.concat(F.lit("Not a count: "), text))
    return F.coalesce(parse_count(text), F.when(~is_missing_count(text), parse_error))


def parse_measure(text: ColumnOrName) -> Column:
    """Parse an integer of up to 15 digits, ignoring dots and surrounding whitespace. '12.5' is 125; '12,5' is null."""
    return _parse_dotted_integer(text, _MEASURE_SEPARATOR_PATTERN, 15)


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse like `parse_measure`, but with a comma as the decimal separator: '1.234,5' becomes 1234.5."""
    fraction_pattern = rf"(?:,{_MEASURE_SEPARATOR_PATTERN}[0-9][0-9.]*+)?"
    is_valid = F.rlike(
        text,
        F.lit(
            _anchor_pattern(
                _digits_pattern(_MEASURE_SEPARATOR_PATTERN, 15) + fraction_pattern
            )
        ),
    )
    return F.when(is_valid, F.translate(text, ",." + WHITESPACE_CHARS, ".")).cast(
        "double"
    )


def coerce_integer(text: ColumnOrName) -> Column:
    """Parse an integer, treating a dot as the decimal point: '07' and '7.0' are 7; '12.5' is null."""
    text = as_column(text)
    lenient_pattern = _anchor_pattern(r"([+-]?[0-9]{1,18})(?:\.0+)?")
    return (
        F.when(text.rlike(r"\A[0-9]{1,18}\z"), text)
        .when(text.rlike(lenient_pattern), F.regexp_extract(text, lenient_pattern, 1))
        .cast("long")
    )


def coerce_double(text: ColumnOrName) -> Column:
    """Parse a finite number in decimal or scientific notation. Return null if invalid."""
    trimmed = strip(text)
    is_valid = trimmed.rlike(
        r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
    )
    return finite_or_null(F.when(is_valid, trimmed).cast("double"))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), as_column(number))


def round_to_integer(number: ColumnOrName) -> Column:
    """Round half to even, which keeps sums unbiased: 1.5 and 2.5 both round to 2."""
    return F.rint(number).cast("long")


def floor_divide(number: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    return F.call_function(
        "div", as_column(number) - F.pmod(number, divisor), F.lit(divisor)
    )


def zero_if_negligible(number: ColumnOrName, tolerance: float) -> Column:
    """Replace values whose magnitude is below `tolerance` with zero, to suppress floating-point noise."""
    return F.when(F.abs(number) < tolerance, 0.0).otherwise(as_column(number))
