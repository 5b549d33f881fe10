"""Parquet does not validate UTF-8, so a single malformed string must not fail a job."""

import pytest
from pyspark.sql import functions as F

from comarca.llm import (
    chat,
    decontamination,
    licenses,
    pieces,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
    urls,
)
from comarca.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows

QUESTION = generate_text("question", 20)
# Synthetic text with an invalid byte and a truncated multi-byte character.
INVALID_UTF8_BYTES = (
    b"http://a\xff.net/ ana@example.org All rights reserved. "
    + QUESTION.encode()
    + b" \xe6\x97"
)
OPERATORS = {
    "toxicity": lambda docs: toxicity.score_severity(
        docs, toxicity.fit_severity(docs.withColumn("grade", F.lit(0)))
    ),
    "urls": lambda docs: urls.classify_urls(
        docs, [urls.UrlRule("block", "net")], url_col="text"
    ),
    "pii": lambda docs: pii.find_spans(
        docs, pii.fit_span_model(generate_synthetic_examples(docs, examples=200))
    ),
    "simhash": simhash.with_fingerprints,
    "pieces": lambda docs: pieces.encode(docs, pieces.PieceModel()),
    "licenses": licenses.scan_licenses,
    "sharding": lambda docs: sharding.assign_shards(docs, 2),
    "decontamination": lambda docs: decontamination.find_leaks(
        docs, docs.toDF("item_id", "text")
    ),
    "chat": lambda docs: chat.audit_round_trip(
        docs.selectExpr("1 AS conv_id", "0 AS turn", "'user' AS role", "text")
    ),
    "quality": quality.build_ledger,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_is_treated_as_replacement_characters(spark, name):
    sanitized_df = documents(spark, [INVALID_UTF8_BYTES.decode(errors="replace")])
    invalid_df = sanitized_df.withColumn(
        "text", F.lit(INVALID_UTF8_BYTES).cast("string")
    )
    actual, expected = (
        collect_sorted_rows(OPERATORS[name](docs).drop("text"))
        for docs in (invalid_df, sanitized_df)
    )
    assert actual == expected != []
