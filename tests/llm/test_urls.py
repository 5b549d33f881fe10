import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from comarca.llm import joins, queries, urls
from tests.support import make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string"
# All URLs are synthetic.
MATCHED_URL_CASES = [
    (
        "https://A.Example.NET/en/1?x=/de/",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/#a", "notexample.net", "/en/", "net/", "block"),
    ("x://example.com/de/a\nb", "example.com", "/de/a\nb", "example.com/de/", "block"),
    ("://É.org/fr/://b.net/", "É.org", "/fr/://b.net/", "org/fr/", "allow"),
]
UNMATCHED_URL_CASES = [
    ("http://example.net?/en/", "example.net", ""),
    ("http://example.net:80/en/", "example.net:80", "/en/"),
    ("http://internet/", "internet", "/"),
    ("example.net/en/", "", ""),
    ("http://a.com/" + "long/" * 2_000, "a.com", "/" + "long/" * 2_000),
    ("", "", ""),
    (None, "", ""),
    (None, "", ""),
]


def generate_url(is_spam, rng):
    words = (
        ["casino", "bets", "pills", "xxx", "win"]
        if is_spam
        else ["library", "museum", "science", "garden", "news"]
    )
    return "https://{}-{}.example/{}/{}".format(
        *rng.choices(words, k=3), rng.randrange(10**6)
    )


def mean_log_likelihood(url, training_urls):
    def extract_ngrams(raw_url):
        text = "\x02" * 4 + re.sub("^[a-z]+://", "", raw_url) + "\x03"
        return [
            ([text[end - size : end] for size in range(5)], text[end])
            for end in range(4, len(text))
        ]

    counts_by_context = defaultdict(Counter)
    log_probs = []
    for contexts, char in (
        ngram
        for training_url in training_urls
        for ngram in extract_ngrams(training_url)
    ):
        for context in contexts:
            counts_by_context[context][char] += 1
    for contexts, char in extract_ngrams(url):
        probability = 1 / 97
        for counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (counts[char] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(probability))
    return sum(log_probs) / len(log_probs)


def test_rule_matching_and_edge_case_urls(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (i, case[0])
            for i, case in enumerate(MATCHED_URL_CASES + UNMATCHED_URL_CASES)
        ],
    )
    pages_df = pages_df.withColumns(
        {name: F.lit(7) for name in ("Host", "score", "label", "row")}
    )
    classified_df = urls.classify_urls(pages_df, queries.URL_RULES)
    actual = collect_sorted_rows(
        classified_df, "page_id", "url", "host", "path", "rule", "verdict", "row"
    )
    assert [row[1:6] for row in actual[: len(MATCHED_URL_CASES)]] == MATCHED_URL_CASES
    assert [row[1:5] for row in actual[len(MATCHED_URL_CASES) :]] == [
        (*case, None) for case in UNMATCHED_URL_CASES
    ]
    assert {row[5:] for row in actual} == {("allow", 7), ("block", 7)}


def test_scores_match_brute_force_and_classify_unlabeled_urls(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 50)
    rng = random.Random(1)
    verdicts = ("allow", "block")
    rows = [
        (i, generate_url(i % 2, rng), verdicts[i % 2] if i >= 30 else None)
        for i in range(330)
    ]
    classified_df = urls.classify_urls(
        make_df(spark, f"{PAGES_SCHEMA}, review string", rows), [], label_col="review"
    )
    actual = sorted(
        classified_df.withColumn("fold", F.expr("pmod(hash(url), 2)")).collect()
    )
    for row in actual[:30]:
        allowed_urls, blocked_urls = (
            [r.url for r in actual if r.review == verdict and r.fold != row.fold]
            for verdict in verdicts
        )
        expected = mean_log_likelihood(row.url, blocked_urls) - mean_log_likelihood(
            row.url, allowed_urls
        )
        assert row.score == pytest.approx(expected, abs=1e-4)
        assert row.verdict == verdicts[row.page_id % 2]


def test_uninformative_labels_yield_probabilities_near_base_rate(spark):
    rng = random.Random(2)
    rows = [
        (i, generate_url(False, rng), "block" if i % 4 == 0 else "allow")
        for i in range(800)
    ]
    classified_df = urls.classify_urls(
        make_df(spark, f"{PAGES_SCHEMA}, review string", rows), [], label_col="review"
    )
    mean_probability, max_probability = classified_df.agg(
        F.avg("block_probability"), F.max("block_probability")
    ).first()
    assert mean_probability == pytest.approx(0.25, abs=0.01) and max_probability < 0.5


def test_blocked_path_does_not_block_host_and_unwanted_words_generalize(spark):
    rng = random.Random(3)

    def make_url(
        names, endings=("com", "net", "org"), folders=("en", "de", "fr", "es")
    ):
        parts = map(rng.choice, (names, endings, folders, range(10**6)))
        return "https://{}.example.{}/{}/{}".format(*parts)

    clean_names = ["library", "museum", "science", "garden"]
    unwanted_names = ["casino-win", "cheap-pills", "poker-bets"]
    # These hosts contain no unwanted word as a separate token, so only the models can block them.
    concatenated_names = ["casinowinpills", "cheappokerbets"]
    no_rule_kwargs = {"endings": ["com", "org"], "folders": ["en", "es"]}
    rows = [
        (0, make_url(clean_names if i % 10 else unwanted_names)) for i in range(2_000)
    ]
    rows += [(1, make_url(clean_names, **no_rule_kwargs)) for _ in range(50)]
    rows += [
        (2, make_url([name], **no_rule_kwargs))
        for name in unwanted_names + concatenated_names
    ]
    classified_df = urls.classify_urls(
        make_df(spark, PAGES_SCHEMA, rows),
        queries.URL_RULES,
        unwanted_words=urls.UNWANTED_WORDS,
    )
    actual = collect_sorted_rows(
        classified_df.filter("page_id > 0"), "page_id", "rule", "verdict"
    )
    assert set(actual) == {(1, None, "allow"), (2, None, "block")}


def test_million_character_url_is_scored_without_truncation(spark):
    rng = random.Random(4)
    verdicts = ("allow", "block")
    rows = [(0, generate_url(i % 2, rng), verdicts[i % 2]) for i in range(200)]
    prefix = "https://" + "museum/" * 20_000
    rows += [(1, prefix, None), (2, prefix + "casino/" * 125_000, None)]
    classified_df = urls.classify_urls(
        make_df(spark, f"{PAGES_SCHEMA}, review string", rows), [], label_col="review"
    )
    assert collect_sorted_rows(
        classified_df.filter("page_id > 0"), "page_id", "verdict"
    ) == [(1, "allow"), (2, "block")]


def test_allows_urls_without_training_examples(spark):
    pages_df = make_df(spark, PAGES_SCHEMA, [(None, "http://a.com/")] * 2)
    assert (
        collect_sorted_rows(
            urls.classify_urls(pages_df, []), "verdict", "block_probability"
        )
        == [("allow", 0.5)] * 2
    )
    assert (
        collect_sorted_rows(urls.classify_urls(pages_df.limit(0), queries.URL_RULES))
        == []
    )
