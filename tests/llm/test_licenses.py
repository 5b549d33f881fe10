import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comarca.llm import licenses, queries
from comarca.llm.license_templates import TEMPLATES
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import get_data_dir, make_df, collect_sorted_rows

MIT = TEMPLATES[0].text


def scan_notices(texts):
    return licenses._LicenseScanner(TEMPLATES, licenses.MIN_COVERAGE).scan(
        pa.array(texts)
    )[2]


def apply_random_edits(text, rng):
    """Delete about 5% of the words and insert about as many, either sampled from the text or synthetic."""
    words = text.split()
    edit_options = (
        [[word], [], [word, rng.choice(words)], [word, "zzarg"]] for word in words
    )
    return " ".join(
        word
        for options in edit_options
        for word in rng.choices(options, [36, 2, 1, 1])[0]
    )


@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    increasing = [
        subsequence
        for size in range(8)
        for subsequence in combinations(values, size)
        if list(subsequence) == sorted(subsequence)
    ]
    actual = tuple(
        value
        for _, value in licenses.longest_increasing_subsequence(list(enumerate(values)))
    )
    assert actual in increasing and len(actual) == len(increasing[-1])


@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 5)))
def test_align_pairs_equal_words_in_order(text, template):
    pairs = licenses.align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert licenses.align(text, text) == [(i, i) for i in range(len(text))]


def test_repeated_words_are_aligned_within_gaps():
    assert licenses.align("the cat x the dog".split(), "the cat the dog".split()) == [
        (0, 0),
        (1, 1),
        (3, 2),
        (4, 3),
    ]


def test_distinguishes_similar_templates(spark):
    texts = [
        f"{generate_text(n, 30)}\n{template.text.upper()}\n{generate_text(-n, 30)}"
        for n, template in enumerate(TEMPLATES)
    ]
    actual = collect_sorted_by_id(licenses.scan_licenses(documents(spark, texts)))
    assert [[notice[:2] for notice in row.notices] for row in actual] == [
        [(template.license, 1.0)] for template in TEMPLATES
    ]


def test_edits_reduce_coverage_and_reordering_prevents_match(spark):
    edited = MIT.replace("free of charge, ", "").replace(
        "any person", "any natural or legal person"
    )
    wrong_version = "licensed under the GNU General Public License, version 7"
    texts = [
        edited,
        " ".join(reversed(MIT.split())),
        MIT[:200],
        wrong_version,
        "all",
        "rights reserved",
    ]
    actual = collect_sorted_by_id(
        licenses.scan_licenses(documents(spark, texts).coalesce(1))
    )
    assert [row.license for row in actual] == ["MIT", *[None] * 5]
    assert actual[0].coverage == pytest.approx(1 - 3 / len(re.findall(r"\w+", MIT)))


def test_reports_offsets_for_every_notice_in_long_text(spark):
    text = f"😀 {generate_text(1, 60_000)} All rights reserved. {MIT} {MIT}"
    (row,) = licenses.scan_licenses(documents(spark, [text])).collect()
    assert [text[notice.start : notice.end] for notice in row.notices] == [
        MIT[:-1],
        MIT[:-1],
        "All rights reserved",
    ]


@given(
    st.dictionaries(st.integers(0, 30), st.integers(0, 3)),
    st.lists(st.integers(0, 3)),
    st.integers(1, 9),
)
def test_window_word_overlap_matches_brute_force(
    word_by_position, template, window_size
):
    positions, words = np.array(sorted(word_by_position.items()), int).reshape(-1, 2).T
    window_counts = (
        Counter(map(word_by_position.get, range(start, start + window_size)))
        for start in positions
    )
    actual = licenses._supply(
        positions,
        positions,
        words,
        np.bincount(np.array(template, int), minlength=4),
        window_size,
    )
    assert actual.tolist() == [
        (counts & Counter(template)).total() for counts in window_counts
    ]


def test_pruning_matches_exhaustive_alignment_for_adjacent_edited_notices(monkeypatch):
    rng = random.Random(1)
    texts = [
        " ".join(
            apply_random_edits(template.text, rng)
            for template in rng.choices(TEMPLATES[:24], k=3)
        )
        for _ in range(100)
    ]
    with_pruning = scan_notices(texts)
    monkeypatch.setattr(licenses._CompiledTemplate, "_settled", lambda *_: range(0))
    monkeypatch.setattr(
        licenses, "_supply", lambda starts, *_: np.full(len(starts), np.inf)
    )
    assert with_pruning == scan_notices(texts)


def test_alignment_count_is_bounded_for_repeated_words_and_edited_notices(monkeypatch):
    aligned_windows = []
    original_align = licenses.align
    monkeypatch.setattr(
        licenses,
        "align",
        lambda text, template: aligned_windows.append(text)
        or original_align(text, template),
    )
    repeated_word_notices, edited_notices = scan_notices(
        [f"{'a ' * 20_000}{MIT}", f"{MIT.replace('merge', 'blend')}\n" * 300]
    )
    assert [notice[0] for notice in repeated_word_notices + edited_notices] == [
        "MIT"
    ] * 301
    assert len(aligned_windows) < 10 * 301


def test_detects_license_from_spdx_tag():
    license_by_tag = {
        "MIT": "MIT",
        "GPL-2.0-or-later": "GPL-2.0",
        "CC-BY-SA-4.0": "CC-BY-SA-4.0",
        "BSD-3-Clause": "BSD-3-Clause",
    }
    actual = scan_notices(
        [
            f"// SPDX-License-Identifier: {tag}\nint main;"
            for tag in (*license_by_tag, "LicenseRef-Own")
        ]
    )
    assert [[notice[0] for notice in notices] for notices in actual] == [
        *([name] for name in license_by_tag.values()),
        [],
    ]


def test_handles_edge_case_rows(spark):
    docs = make_df(
        spark, DOCS_SCHEMA, [*enumerate(EDGE_CASE_TEXTS), (None, MIT), (None, MIT)]
    ).withColumn("license", F.lit(0))
    assert (
        collect_sorted_rows(licenses.scan_licenses(docs), "license")
        == [(None,)] * len(EDGE_CASE_TEXTS) + [("MIT",)] * 2
    )
    assert collect_sorted_rows(licenses.scan_licenses(docs.limit(0))) == []


def test_query_finds_license_notices_in_generated_corpus(spark):
    data_dir = get_data_dir("sf0.01")
    expected_df = queries.read_table(spark, data_dir, "documents").filter(
        "text RLIKE '(?i)license|rights reserved'"
    )
    actual_df = queries.license_notices(spark, data_dir).filter("license IS NOT NULL")
    assert (
        collect_sorted_rows(actual_df, "doc_id")
        == collect_sorted_rows(expected_df, "doc_id")
        != []
    )
