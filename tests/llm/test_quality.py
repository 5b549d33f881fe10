import random
import re
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from comarca.llm import quality, queries
from comarca.llm.queries_sql import QUALITY_VERDICTS
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_data_dir, make_df, get_physical_plan, collect_sorted_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
CLEAN_TEXT = generate_text(1, 60) + "."
FILTER_CASES = {
    CLEAN_TEXT: "",
    generate_text(2, 19): "too_few_words",
    f"{generate_text(3, 15)} {generate_text(3, 15)}": "repeated_passages",
    CLEAN_TEXT.upper(): "shouting",
    CLEAN_TEXT.upper().replace(" ", "# "): "many_symbols,shouting",
    " ".join(map(str, range(1000, 1030))): "few_letters",
    f"{CLEAN_TEXT}\nmenu\nmenu\nmenu": "repeated_lines",
    CLEAN_TEXT.replace(" ", "longer" * 2 + " "): "odd_word_length",
}


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "a ", "b\n", "é#\t", " \n"], k=size))
        for size in range(90)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *FILTER_CASES,
        *random_texts,
        "a " * 8,
        "a " * 9,
        f"{generate_text(4, 40_000)}\n{generate_text(4, 9)}",
    ]
    metrics_df = quality.build_ledger(documents(spark, texts))
    assert collect_sorted_rows(metrics_df, "doc_id", *BASE_METRIC_COLUMNS) == [
        (n, *reference_metrics(text or "")) for n, text in enumerate(texts)
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(metrics_df))


def test_applies_policies_to_stored_metrics(spark, tmp_path):
    metrics_df = quality.write_quality_metrics(
        quality.build_ledger(documents(spark, FILTER_CASES)), str(tmp_path / "ledger")
    )
    expected = [
        (n, failed_rules, not failed_rules)
        for n, failed_rules in enumerate(FILTER_CASES.values())
    ]
    assert (
        collect_sorted_rows(
            quality.apply_policy(metrics_df), "doc_id", "failed_rules", "kept"
        )
        == expected
    )
    assert collect_sorted_rows(
        quality.apply_policy(metrics_df, quality.MINIMAL_POLICY).filter("NOT kept"),
        "doc_id",
    ) == [(1,), (2,)]


def test_ablation_matches_applying_modified_policy(spark):
    metrics_df = quality.build_ledger(
        documents(spark, [*FILTER_CASES, CLEAN_TEXT[:-1]])
    )
    rows = metrics_df.collect()

    def count_passing_docs_and_words(rules):
        word_counts = [
            row.n_words
            for row in rows
            if not row.failure_bits & quality.QualityPolicy(0, tuple(rules)).mask
        ]
        return len(word_counts), sum(word_counts)

    before = count_passing_docs_and_words(quality.STANDARD_POLICY.rules)
    report = {row.rule: row for row in quality.ablate_rules(metrics_df).collect()}
    for rule in quality.RULES:
        after = count_passing_docs_and_words(
            {rule} ^ set(quality.STANDARD_POLICY.rules)
        )
        assert report[rule][3:5] == (after[0] - before[0], after[1] - before[1])
    assert report["shouting"][1:] == (
        True,
        2,
        1,
        60,
        quality.QualityPolicy(0, ("many_symbols",)).mask,
    )
    assert report["unfinished_lines"].documents_changed == -1


def test_value_at_threshold_passes(spark):
    thirty_percent_repeated = (
        f"{generate_text(5, 15)} x {generate_text(6, 68)} y {generate_text(5, 15)}"
    )
    metrics_df = quality.build_ledger(
        documents(spark, [generate_text(7, 20), thirty_percent_repeated])
    )
    actual = collect_sorted_rows(
        quality.apply_policy(metrics_df), "n_words", "n_repeat_words", "kept"
    )
    assert actual == [(20, 0, True), (100, 30, True)]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs = make_df(
        spark, DOCS_SCHEMA, [(1, "a b"), (1, "a b"), (None, None)]
    ).withColumn("n_words", F.lit("other"))
    for passthrough_cols in (["doc_id"], docs.columns):
        assert collect_sorted_rows(
            quality.build_ledger(docs, passthrough_cols), "doc_id", "n_words"
        ) == [(None, 0), (1, 2), (1, 2)]
    assert (
        collect_sorted_rows(quality.ablate_rules(quality.build_ledger(docs.limit(0))))
        == []
    )


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.001")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        assert collect_sorted_rows(queries.quality_verdicts(spark, data_dir)) == sorted(
            connection.sql(QUALITY_VERDICTS).fetchall()
        )
