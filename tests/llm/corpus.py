"""Synthetic text and document helpers for the corpus operator tests."""

import random

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"
_SYLLABLES = [
    "ba",
    "che",
    "di",
    "fo",
    "gu",
    "ké",
    "lo",
    "mi",
    "nu",
    "ñe",
    "pra",
    "ri",
    "so",
    "tü",
    "ve",
    "zan",
]
# Null, empty, blank, single word, unusual whitespace, and non-ASCII characters, including beyond U+FFFF.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "a\u00a0b\x0bc\x0cd\x1ce\u2028f",
    "ÉCOLE école İß 日本語 😀 e\u0301 \x00",
]


def generate_text(seed, num_words):
    """Generate deterministic synthetic text. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def collect_sorted_by_id(df):
    """Collect the rows of a DataFrame, sorted by doc_id."""
    return sorted(df.collect(), key=lambda row: row.doc_id)
