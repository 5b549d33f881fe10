import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comarca.llm import decontamination, queries
from comarca.llm.decontamination import GAP, MATCH, MISMATCH
from comarca.operators import distribution
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_data_dir, make_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = generate_text("question", 40)
ESSAY = generate_text("essay", 400)
RIDDLE = "what walks on four"


def reference_alignment_score(passage, item):
    scores = np.zeros((len(passage) + 1, len(item) + 1), int)
    for i, j in np.ndindex(len(passage), len(item)):
        pair_score = MATCH if passage[i] == item[j] else MISMATCH
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + pair_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


def replace_every_nth_word(text, n):
    return " ".join(
        "other" if i % n == n - 1 else word for i, word in enumerate(text.split())
    )


def perturb_except_first_trigram(text):
    """Return a synthetic near-duplicate of the text in which only the first trigram is intact."""
    first, rest = text.split(" ", 1)
    return f"{first} {replace_every_nth_word(rest, 3)}"


def embed_passage(seed, passage, num_prefix_words=50):
    return f"{generate_text(seed, num_prefix_words)} start {passage} end {generate_text(-seed, 50)}"


@pytest.fixture
def benchmark(spark):
    return make_df(
        spark,
        ITEMS_SCHEMA,
        [*enumerate([QUESTION, ESSAY, RIDDLE, QUESTION, None, "ba"], 1), (None, "")],
    )


@given(
    st.lists(st.integers(0, 3), max_size=25), st.lists(st.integers(0, 3), max_size=12)
)
def test_smith_waterman_matches_reference(passage, item):
    score, start, end = decontamination.smith_waterman(
        np.array(passage), np.array(item)
    )
    assert (
        score
        == reference_alignment_score(passage, item)
        == reference_alignment_score(passage[start:end], item)
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_finds_leaks_with_scores_and_offsets(spark, benchmark, monkeypatch, broadcasts):
    if not broadcasts:
        monkeypatch.setattr(distribution, "MAX_BROADCAST_BYTES", -1)
    words = QUESTION.split()
    passages = [
        QUESTION,
        QUESTION.upper().replace(" ", ", "),
        replace_every_nth_word(QUESTION, 4),
        " ".join([*words[:10], "an", "aside", *words[10:25], *words[27:]]),
        " ".join(ESSAY.split()[200:220]),
        RIDDLE,
        " ".join(words[:7]),
        " ".join(reversed(words)),
        "what walks on two",
    ]
    texts = [
        embed_passage(n + 1, passage, 50 if n else 50_000)
        for n, passage in enumerate(passages)
    ]
    leaks = collect_sorted_rows(
        decontamination.find_leaks(documents(spark, texts), benchmark)
    )
    assert [row[:2] for row in leaks] == list(enumerate([1, 1, 1, 1, 2, 3]))
    assert [row[2] for row in leaks] == [1, 1, 51 / 80, 68 / 80, 0.05, 1]
    assert [texts[n][slice(*leaks[n][3:])] for n in (0, 1, 3, 4, 5)] == [
        passages[n] for n in (0, 1, 3, 4, 5)
    ]


def test_duplicate_texts_are_aligned_once_and_all_reported(
    spark, benchmark, monkeypatch
):
    alignment_count = spark.sparkContext.accumulator(0)
    original_align = decontamination._align_passages

    def align_and_count(batches):
        for batch in original_align(batches):
            alignment_count.add(len(batch))
            yield batch

    monkeypatch.setattr(decontamination, "_align_passages", align_and_count)
    leaks = decontamination.find_leaks(
        documents(spark, [embed_passage(1, QUESTION)] * 200), benchmark
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "score") == [
        (doc_id, 1, 1.0) for doc_id in range(200)
    ]
    assert alignment_count.value == 1


def test_finds_edited_copies_regardless_of_frequency(spark, benchmark):
    texts = [
        embed_passage(
            n + 1,
            [replace_every_nth_word(QUESTION, 4), RIDDLE, " ".join(ESSAY.split()[:4])][
                n % 3
            ],
        )
        for n in range(300)
    ]
    leaks = decontamination.find_leaks(documents(spark, texts), benchmark)
    assert collect_sorted_rows(leaks, "doc_id") == [
        (n,) for n in range(300) if n % 3 < 2
    ]


def test_duplicate_texts_count_once_towards_seed_frequency(spark, benchmark):
    texts = [embed_passage(1, perturb_except_first_trigram(QUESTION))] * 6 + [
        embed_passage(2, " ".join(QUESTION.split()[20:23]))
    ]
    leaks = decontamination.find_leaks(documents(spark, texts), benchmark)
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [(n, 1) for n in range(6)]


def test_item_without_rare_seed_falls_back_to_least_frequent_seed(spark, benchmark):
    texts = [
        embed_passage(n + 1, perturb_except_first_trigram(QUESTION)) for n in range(30)
    ]
    leaks = decontamination.find_leaks(documents(spark, texts), benchmark)
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [
        (n, 1) for n in range(30)
    ]


def test_shared_boilerplate_is_not_a_seed_but_its_items_are_still_found(spark):
    boilerplate = generate_text("instructions", 14)
    questions = [
        f"{boilerplate} {generate_text(f'question {n}', 30)}" for n in range(20)
    ]
    variants = [QUESTION + "!" * n for n in range(20)]
    texts = (
        [embed_passage(n + 1, boilerplate) for n in range(20)]
        + [questions[3]]
        + [QUESTION] * 10
    )
    leaks = decontamination.find_leaks(
        documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, [*enumerate(questions + variants)]),
    )
    assert {doc_id for (doc_id,) in collect_sorted_rows(leaks, "doc_id")} == set(
        range(20, 31)
    )
    assert (20, 3, 1) in collect_sorted_rows(leaks, "doc_id", "item_id", "score")


def test_long_passage_shared_by_many_items_is_found_in_every_document(spark):
    passage = generate_text("passage", 200)
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [
            (n, f"{passage} question {generate_text(f'question {n}', 19)}")
            for n in range(20)
        ],
    )
    docs = documents(
        spark,
        [embed_passage(n % 10 + 1, passage) for n in range(1_000)]
        + [generate_text("clean", 300)],
    )
    leaks = collect_sorted_rows(
        decontamination.find_leaks(docs, items), "doc_id", "item_id", "score"
    )
    assert len(leaks) == 20_000
    assert leaks == [
        (doc_id, item_id, 200 / 220) for doc_id in range(1_000) for item_id in range(20)
    ]
    assert collect_sorted_rows(
        decontamination.drop_contaminated(docs, items), "doc_id"
    ) == [(1_000,)]


def test_shared_text_is_evaluated_per_item_and_joined_once(spark, monkeypatch):
    captured_groups = []
    original_group_seeds = decontamination._group_seeds
    monkeypatch.setattr(
        decontamination,
        "_group_seeds",
        lambda seeds: captured_groups.append(original_group_seeds(seeds))
        or captured_groups[0],
    )
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [
            (item_id, f"{generate_text(item_id, item_id - 1)} item{item_id} {QUESTION}")
            for item_id in range(31, 46)
        ],
    )
    leaks = decontamination.find_leaks(
        documents(spark, [embed_passage(n + 1, QUESTION) for n in range(6)]), items
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [
        (n, item_id) for n in range(6) for item_id in range(31, 41)
    ]
    groups, members = captured_groups[0]
    assert groups.groupBy("seed").count().filter("count > 1").isEmpty()
    assert members.count() == 10


def test_deduplicates_seeds_within_repetitive_item(spark, monkeypatch):
    captured_seeds = []
    original_find_passages = decontamination._find_passages
    monkeypatch.setattr(
        decontamination,
        "_find_passages",
        lambda docs, seeds: captured_seeds.append(seeds)
        or original_find_passages(docs, seeds),
    )
    matrix = "sum the matrix" + " 0" * 200
    repeated_question = " ".join([QUESTION] * 3)
    texts = [
        "0 " * 20_000,
        embed_passage(1, matrix),
        embed_passage(2, repeated_question),
        embed_passage(3, "0 0 0 0 0 0 0"),
    ]
    leaks = decontamination.find_leaks(
        documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, [(1, matrix), (2, repeated_question)]),
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "score") == [
        (0, 1, 200 / 203),
        (1, 1, 1),
        (2, 2, 1),
    ]
    assert (
        captured_seeds[0].groupBy("seed", "item").count().filter("count > 1").isEmpty()
    )


def test_handles_edge_case_rows(spark, benchmark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (50, "fine"),
        (50, "fine"),
    ]
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [*clean_rows, (None, QUESTION), (50, QUESTION), (51, ESSAY), (51, ESSAY)],
    )
    decontaminated_df = decontamination.drop_contaminated(
        docs.withColumns({"doc": F.lit(1), "item_id": F.lit(2)}), benchmark
    )
    assert collect_sorted_rows(decontaminated_df) == [
        (*row, 1, 2)
        for row in collect_sorted_rows(make_df(spark, DOCS_SCHEMA, clean_rows))
    ]


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert (
        collect_sorted_rows(decontamination.find_leaks(documents(spark, []), benchmark))
        == []
    )
    assert (
        collect_sorted_rows(
            decontamination.find_leaks(documents(spark, [QUESTION]), benchmark.limit(0))
        )
        == []
    )


def test_query_finds_injected_passages(spark):
    data_dir = get_data_dir("sf0.01")
    docs, items = (
        queries.read_table(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    exact_matches = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    assert (
        set(
            collect_sorted_rows(
                queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id"
            )
        )
        == exact_matches
        != set()
    )
