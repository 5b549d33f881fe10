"""Synthetic training data for use without annotations: fake PII and hard negatives inserted into real sentences."""

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.batches import add_arrow_columns, text_or_empty
from comarca.llm.joins import sample_distinct_keys
from comarca.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    SPANS_TYPE,
    Span,
    iban_remainder,
    luhn_remainder,
)
from comarca.runtime import checkpoint

MAX_SOURCE_DOCS = 500
NUM_EXAMPLES = 6_000
_CONTEXT_WORDS = 6

# Placeholders: # digit, % hex digit, & uppercase letter, ? letter or digit, * word, ^ integer from 0 to 255.
# Each entry is (kind, template, whether the format is unambiguous without a context keyword).
_PII_FORMATS = [
    ("email", "*.*@*.com", True),
    ("email", "*##@*#.*.org", True),
    ("email", "* @ *.net", True),
    ("email", "* [at] * [dot] org", True),
    ("email", "*(at)*.de", True),
    ("email", "*.* at * dot com", True),
    ("ip", "^.^.^.^", True),
    ("ip", "^[.]^[.]^[.]^", True),
    ("ip", "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%", True),
    ("ip", "fe80::%%%%:%%%%", True),
    ("card", "4###############", True),
    ("card", "5###.####.####.####", True),
    ("card", "4### #### #### ####", True),
    ("card", "37##-######-#####", True),
    ("phone", "(###) ###-####", True),
    ("phone", "+# (###) ###-####", True),
    ("phone", "+## ### ### ###", True),
    ("phone", "###-###-####", True),
    ("phone", "###.###.####", True),
    ("phone", "0# ## ## ## ##", True),
    ("phone", "0###/#######", False),
    ("phone", "### ### ###", False),
    ("phone", "##########", False),
    ("national_id", "###-##-####", True),
    ("national_id", "### ## ####", False),
    ("national_id", "########&", False),
    ("iban", "ES00 #### #### #### #### ####", True),
    ("iban", "DE00##################", True),
    ("iban", "GB00 &&&& #### #### #### ##", True),
    ("secret", "%" * 32, False),
    ("secret", "%" * 40, False),
    ("secret", "*_#" + "?" * 28, False),
]
_HARD_NEGATIVE_FORMATS = [
    *(template for _, template, is_unambiguous in _PII_FORMATS if not is_unambiguous),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
        "####-####",
        "## ## ##",
        "###-####",
        "#.##",
        "###.##",
    ),
    *(
        "# ### ###",
        "##.###.###",
        "978-#-####-####-#",
        "#.##.9##.#",
        "3##.^.^.^",
        "&&##-########",
        "&&##############",
    ),
    *(
        "#" * 12,
        "#" * 15,
        "#" * 16,
        "#" * 16,
        "####-####-####-####",
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    ),
    *("* at *.*", "* at *.com", "* at ##.##", "*-*-*-*-####"),
]
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": string.hexdigits[:16],
    "&": string.ascii_uppercase,
    "?": string.ascii_letters + string.digits,
    "^": [str(number) for number in range(256)],
}


def _fill_placeholders(
    template: str, kind: str | None, words: Sequence[str], rng: random.Random
) -> str:
    alphabets = {
        **_PLACEHOLDER_ALPHABETS,
        "*": [word.lower() for word in words if word.isalpha()] or ["name"],
    }
    value = "".join(rng.choice(alphabets.get(char, char)) for char in template)
    if kind == "card":
        return value[:-1] + str(
            -luhn_remainder("".join(filter(str.isdigit, value[:-1])) + "0") % 10
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value


def _generate_example(source_words: Sequence[str], rng: random.Random) -> dict:
    insert_pos = rng.randrange(len(source_words) + 1)
    left_context = source_words[
        max(insert_pos - rng.randrange(_CONTEXT_WORDS), 0) : insert_pos
    ]
    right_context = source_words[
        insert_pos : insert_pos + rng.randrange(_CONTEXT_WORDS)
    ]
    kind, template, is_unambiguous = (
        rng.choice(_PII_FORMATS)
        if rng.random() < 0.5
        else (None, rng.choice(_HARD_NEGATIVE_FORMATS), True)
    )
    prefix = "".join(f"{word} " for word in left_context)
    if not is_unambiguous or rng.random() < 0.4:
        prefix += rng.choice(CONTEXT_KEYWORDS[kind or "harmless"]) + rng.choice(
            [" ", ": ", " is ", ' = "', "=", " no. "]
        )
    value = _fill_placeholders(template, kind, [*left_context, *right_context], rng)
    spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return {
        "text": prefix
        + value
        + rng.choice([" ", " ", ". ", ", ", '" '])
        + " ".join(right_context),
        "spans": spans,
    }


def generate_synthetic_examples(
    docs: DataFrame,
    max_source_docs: int = MAX_SOURCE_DOCS,
    examples: int = NUM_EXAMPLES,
) -> DataFrame:
    """Generate about `examples` rows of `text` and ground-truth `spans` from at most `max_source_docs` documents.

    The empty string is always included as a source, so examples are generated even when `docs` is empty.
    """
    source_df = sample_distinct_keys(
        docs.select(text_or_empty("text").alias("text")), "text", max_source_docs
    )
    source_df = checkpoint(
        source_df.union(docs.sparkSession.range(1).select(F.lit(""))).distinct()
    )
    examples_per_doc = -(-examples // source_df.count())

    def generate_batch(texts: pa.Array) -> list[list]:
        generated = []
        for text in texts.to_pylist():
            words, rng = [
                word for word in text.split() if not re.search("[0-9@]|.{30}", word)
            ], random.Random(text)
            generated.append(
                [_generate_example(words, rng) for _ in range(examples_per_doc)]
            )
        return [generated]

    schema = f"examples array<struct<text: string, spans: {SPANS_TYPE}>>"
    return add_arrow_columns(source_df, F.col("text"), generate_batch, schema).select(
        F.inline("examples")
    )
