"""Column expressions for splitting delimited lines into arrays of fields and joining them back.

Spark's CSV parser needs the column count in advance and silently repairs malformed quoting. The landing
step must count the fields in each line and detect malformed quotes, so it uses these expressions instead.

A field is quoted only if it starts with a double quote, and quotes inside it are escaped by doubling.
Most lines contain no quotes, so every function here has a fast path for that case.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.functions.text import ColumnOrName, as_column


def _escape_separator(separator: str) -> str:
    if (
        len(separator) != 1
        or not separator.isascii()
        or separator.isalnum()
        or separator == '"'
    ):
        raise ValueError(
            f"A separator is one ASCII character other than a letter, digit or quote: {separator!r}"
        )
    return "\\" + separator


def _field(separator: str) -> str:
    return rf'(?:"(?:[^"]++|"")*+"|(?!")[^{_escape_separator(separator)}]*+)'


def _extract_raw_fields(line: Column, separator: str) -> Column:
    next_field_pattern = rf"\G({_field(separator)}){_escape_separator(separator)}"
    return F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(next_field_pattern)
    )


def _contains_any(text: Column, characters: str) -> Column:
    return reduce(or_, map(text.contains, characters))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_well_quoted(line: ColumnOrName, separator: str) -> Column:
    """Check that every quoted field is closed immediately before a separator or the end of the line."""
    line = as_column(line)
    field_pattern = _field(separator)
    return ~line.contains('"') | line.rlike(
        rf"\A{field_pattern}(?:{_escape_separator(separator)}{field_pattern})*+\z"
    )


def count_fields(line: ColumnOrName, separator: str) -> Column:
    """Count the fields in a line. Return null if its quoting is malformed."""
    line = as_column(line)
    separator_count = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit(separator))
    )
    fast_path = F.when(~line.contains('"'), separator_count + 1)
    return fast_path.when(
        is_well_quoted(line, separator), F.size(_extract_raw_fields(line, separator))
    )


def count_empty_fields(line: ColumnOrName, separator: str) -> Column:
    """Count the empty fields in a correctly quoted line."""
    line = as_column(line)
    may_have_empty = F.concat(F.lit(separator), line, F.lit(separator)).contains(
        separator * 2
    ) | line.contains('""')
    empty_fields = F.filter(split_fields(line, separator), lambda value: value == "")
    return F.when(may_have_empty, F.size(empty_fields)).otherwise(0)


def split_fields(line: ColumnOrName, separator: str) -> Column:
    """Split a line into an array of unquoted values. Return null if its quoting is malformed."""
    line = as_column(line)
    fast_path = F.when(~line.contains('"'), F.split(line, _escape_separator(separator)))
    return fast_path.when(
        is_well_quoted(line, separator),
        F.transform(_extract_raw_fields(line, separator), _unquote),
    )


def join_fields(fields: ColumnOrName, separator: str, line_breaks: str = "") -> Column:
    """Join fields into a line, quoting only values that contain the separator, a quote or any of `line_breaks`."""

    def quote_if_needed(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(
            _contains_any(value, f'"{separator}{line_breaks}'), quoted
        ).otherwise(value)

    return F.array_join(F.transform(fields, quote_if_needed), separator)


def change_separator(
    line: ColumnOrName, old_sep: str, new_sep: str, line_breaks: str = ""
) -> Column:
    """Convert a correctly quoted line to another separator, using the quoting rules of `join_fields`."""
    line = as_column(line)
    rejoined = F.when(
        _contains_any(line, f'"{new_sep}{line_breaks}'),
        join_fields(split_fields(line, old_sep), new_sep, line_breaks),
    )
    return rejoined.otherwise(F.replace(line, F.lit(old_sep), F.lit(new_sep)))
