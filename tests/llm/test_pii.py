"""All names, numbers and keys in these tests are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comarca.llm import boosting, pii, queries
from comarca.llm.pii_candidates import find_candidate_spans
from comarca.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import get_data_dir, make_df, collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTION_CASES = {
    "😀 é ana@example.org,\nor 192.0.2.1.": "😀 é <EMAIL>,\nor <IP>.",
    "write to ana [at] example [dot] org today": "write to <EMAIL> today",
    "just call (202) 555-0143 later": "just call <PHONE> later",
    "my phone: 2025550143": "my phone: <PHONE>",
    "paid 4111.1111.1111.1111 then": "paid <CARD> then",
    "ssn 078-05-1120": "ssn <NATIONAL_ID>",
    "to DE89370400440532013000 please": "to <IBAN> please",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"': 'token = "<SECRET>"',
    "4111111111111111@example.org": "<EMAIL>",
}
NON_PII_TEXTS = [
    "your order: 2025550143",
    "on 2021-03-04 at 10:15:00",
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567",
    "some 1234567812345678 things",
    "it costs 12.345.678 in all",
]


def is_valid_match(kind, value):
    digits = [int(char) for char in value if char in "0123456789"][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ),
        key=lambda s: s[1],
    )


def prefiltered_candidate_spans(line):
    return [
        span
        for _, _, candidate_line in pii._iter_candidate_lines(pa.array([line]))
        for span in find_candidate_spans(candidate_line)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(
        generate_synthetic_examples(
            documents(spark, [generate_text(seed, 200) for seed in range(20)])
        )
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3_000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    classifier = boosting.fit_boosted_trees(features[:2_000], labels[:2_000])
    assert (
        (classifier.probability(features[2_000:]) > 0.5) == labels[2_000:]
    ).mean() > 0.95


def test_threshold_increases_to_meet_target_precision():
    scores = np.array([0.2, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([1, 1, 0, 1, 1], bool)
    assert [
        boosting.threshold_for_precision(scores, labels, target_precision)
        for target_precision in (0.7, 0.9)
    ] == [0.5, 0.7]


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+-( \né10",
                "255",
                "256.",
                "1.0.",
                "b.c",
                "4111 1111 1111 1111",
                "+1202555",
            ]
        )
    )
)
def test_certain_spans_match_reference_patterns(model, fragments):
    text = "".join(fragments)
    (_, certain_spans), (_, all_spans) = model.find(pa.array(["1\n2", text]))
    assert certain_spans == reference_spans(text)
    assert set(certain_spans) <= set(all_spans)


@pytest.mark.parametrize(
    "line",
    [
        "email: ana.lopez at example.com",
        "ana AT ñandú.es",
        "ana[aT]b.org",
        "ana at b dOt org",
        "fade:beef::CAB",
    ],
)
def test_candidates_without_digits_pass_prefilter(line):
    assert prefiltered_candidate_spans(line) == find_candidate_spans(line) != []


@settings(max_examples=2_000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"é.:-_ @1",
                "ana",
                "Fe:",
                "ab.cd",
                " at ",
                " aT ",
                "(At]",
                " doT ",
                "{DOt}",
            ]
        )
    )
)
def test_prefilter_preserves_candidates(fragments):
    assert prefiltered_candidate_spans("".join(fragments)) == find_candidate_spans(
        "".join(fragments)
    )


def test_context_disambiguates_obfuscated_email_with_literal_dot(spark, model):
    texts = ["email: ana.lopez at example.com", "have a look at example.com"]
    assert [
        row.text
        for row in collect_sorted_by_id(pii.redact(documents(spark, texts), model))
    ] == ["email: <EMAIL>", texts[1]]


def test_redacts_based_on_format_and_context(spark, model):
    texts = [*REDACTION_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    redacted = collect_sorted_by_id(pii.redact(documents(spark, texts), model))
    assert [row.text for row in redacted] == [
        REDACTION_CASES.get(text, text) for text in texts
    ]


def test_accuracy_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(
        documents(spark, [generate_text(99, 500)]), examples=2_000
    ).withColumnRenamed("spans", "truth")
    rates_df = (
        pii.find_spans(examples, model)
        .groupBy(F.size("truth"))
        .agg(F.expr("avg(int(size(spans) > 0))"))
    )
    detection_rates = dict(rates_df.collect())
    assert detection_rates[1] > 0.97 and detection_rates[0] < 0.06


def test_scans_long_repetitive_text_to_the_end_in_linear_time(spark, model):
    text = (
        " ".join(fragment * 100_000 for fragment in ("a", "1", "a.", "1-", "+"))
        + " ana@example.org"
    )
    (row,) = pii.find_spans(documents(spark, [text]), model).collect()
    assert row.certain_spans == [("email", len(text) - 15, len(text))]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark, model):
    docs = make_df(spark, DOCS_SCHEMA, [(None, "a@b.cc")] * 2).withColumn(
        "spans", F.lit(1)
    )
    assert collect_sorted_rows(pii.redact(docs, model)) == [(None, "<EMAIL>", 1)] * 2
    assert (
        collect_sorted_rows(pii.find_spans(docs, model), "spans")
        == [([("email", 0, 6)],)] * 2
    )
    assert (
        collect_sorted_rows(
            pii.redact(
                docs.limit(0),
                pii.fit_span_model(generate_synthetic_examples(docs.limit(0))),
            )
        )
        == []
    )


def test_query_matches_reference_patterns(spark):
    data_dir, expected = get_data_dir("sf0.001"), []
    for doc in collect_sorted_by_id(queries.read_table(spark, data_dir, "documents")):
        spans = reference_spans(doc.text)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc.doc_id,
                *(sum(span[0] == kind for span in spans) for kind in PATTERNS),
                digest,
            )
        )
    assert (
        collect_sorted_rows(queries.personal_data_spans(spark, data_dir).drop("spans"))
        == expected
    )
