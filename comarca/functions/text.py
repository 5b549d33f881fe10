"""Column expressions for cleaning names and labels."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters with the Unicode White_Space property. Spark's built-in `trim` only removes ASCII spaces.
WHITESPACE_CHARS = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
# The same characters as a Java regex character class.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. Return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    text = as_column(text)
    # Fast path: most values start and end with printable ASCII, and checking that is several times cheaper than trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE_CHARS)))


def strip_or_empty(text: ColumnOrName) -> Column:
    """Strip whitespace and replace null with '', for non-nullable string columns."""
    return F.coalesce(strip(text), F.lit(""))


def remove_punctuation(text: ColumnOrName) -> Column:
    """Delete commas and parentheses: 'Mill, The (Old)' becomes 'Mill The Old'."""
    for char in ",()":
        text = F.replace(text, F.lit(char))
    return text


def is_label(text: ColumnOrName, labels: Iterable[str]) -> Column:
    """Check whether the text is one of `labels`, ignoring case and surrounding whitespace. Null input returns null."""
    labels_pattern = "|".join(re.escape(label) for label in labels) or "(?!)"
    return F.rlike(
        text,
        F.lit(
            rf"(?iu)\A{WHITESPACE_PATTERN}*+(?:{labels_pattern}){WHITESPACE_PATTERN}*+\z"
        ),
    )


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units, as SQL databases count it: characters above U+FFFF count as two."""
    return F.length(F.regexp_replace(text, r"[\x{10000}-\x{10FFFF}]", "__"))
