"""Column expressions for parsing and normalizing codes, labels, periods and file names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.functions.numbers import floor_divide
from comarca.functions.text import WHITESPACE_PATTERN, ColumnOrName, as_column

# Matches a province label: one or two digits, an optional dash, en dash or colon, and the name.
CODE_AND_NAME_PATTERN = (
    rf"(?d)\A([0-9]{{1,2}}){WHITESPACE_PATTERN}*[-–:]*{WHITESPACE_PATTERN}*(.+)\z"
)
# Matches a quarter such as '2020T3'.
QUARTER_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}*+([0-9]{{4}})T([1-4]){WHITESPACE_PATTERN}*+\z"
)
# Matches the separator between a cause-of-death code and its name.
CAUSE_SEPARATOR_PATTERN = rf"{WHITESPACE_PATTERN}{{2,}}"


def _extract_group(text: ColumnOrName, pattern: str, index: int) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, index), F.lit(""))


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to at least `width` digits. Unlike `lpad`, this never truncates longer values."""
    digits = as_column(number).cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def digits_of(text: ColumnOrName) -> Column:
    """Parse the digits in a string as an integer: 'P-07' becomes 7. Return null if there are no digits."""
    return _extract_group(
        F.regexp_replace(text, "[^0-9]+", ""), r"\A0*([0-9]{1,18})\z", 1
    ).cast("long")


def deflate_code(code: ColumnOrName) -> Column:
    """Remove the extra trailing zero from a code that was written as '28.0' and parsed as 280.

    Valid multiples of 10 are divided too, so only use this on input known to have the extra zero.
    """
    code = as_column(code)
    return F.when((code > 0) & (code % 10 == 0), floor_divide(code, 10)).otherwise(code)


def normalize_code(code: ColumnOrName) -> Column:
    """Format an integer as a province code: drop the sign, drop the last digit if 100 or more, and pad to two digits."""
    abs_code = F.abs(code)
    return zero_pad(
        F.when(abs_code >= 100, floor_divide(abs_code, 10)).otherwise(abs_code), 2
    )


def composite_code(**widths: int) -> Column:
    """Concatenate the named integer columns, each zero-padded to its width. Return null if any is out of range."""
    parts = [
        F.when(F.col(name).between(0, 10**width - 1), zero_pad(name, width))
        for name, width in widths.items()
    ]
    return F.concat(*parts)


def split_code_name(label: ColumnOrName) -> tuple[Column, Column]:
    """Split a trimmed label such as '7 - Isles' into '07' and 'Isles'. Both are null if it has no code."""
    return F.lpad(
        _extract_group(label, CODE_AND_NAME_PATTERN, 1), 2, "0"
    ), _extract_group(label, CODE_AND_NAME_PATTERN, 2)


def split_cause(label: ColumnOrName) -> tuple[Column, Column]:
    """Split a trimmed cause-of-death label into code and name at the first run of two or more whitespace characters.

    If there is no such separator, the whole label is the code and the name is null.
    """
    parts = F.split(label, CAUSE_SEPARATOR_PATTERN, 2)
    return F.get(parts, 0), F.get(parts, 1)


def split_quarter(period: ColumnOrName) -> tuple[Column, Column]:
    """Split a period such as '2020T3' into year and quarter. Both are null for any other format."""
    return _extract_group(period, QUARTER_PATTERN, 1).cast("long"), _extract_group(
        period, QUARTER_PATTERN, 2
    ).cast("long")


def year_in_file_name(file_name: ColumnOrName) -> Column:
    """Extract the year as the first run of digits before the file extension, or null if there is none."""
    return _extract_group(
        file_name, r"(?s)\A[^0-9]*+0*([0-9]{1,18})(?![0-9]).*\.", 1
    ).cast("long")


def matches_glob(file_name: ColumnOrName, pattern: str) -> Column:
    """Match a file name against a case-sensitive glob pattern with the wildcards * and ?."""
    escaped_pattern = re.sub(r"[\\%_]", r"\\\g<0>", pattern)
    return F.like(file_name, F.lit(escaped_pattern.replace("*", "%").replace("?", "_")))
