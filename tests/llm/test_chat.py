"""All conversations in these tests are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from comarca.llm import chat
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import make_df, get_physical_plan, collect_sorted_rows, settings

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CHAT_ML = chat.ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>\n")


def expected_digests(rows):
    expected = []
    for conv_id in sorted(
        {row[0] for row in rows}, key=lambda value: (value is not None, value)
    ):
        turns = sorted(
            (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
            for row in rows
            if row[0] == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return expected


def test_formats_conversation_with_single_shuffle(spark):
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, 1, "assistant", "a\\b</turn>"), (1, 0, "user", "¿😀?")],
    )
    formatted = chat.format_conversations(turns)
    assert get_physical_plan(formatted).count("Exchange") == 1
    text = r"<turn>user<text>¿😀?</turn><turn>assistant<text>a\\b<\/turn></turn>"
    assert collect_sorted_rows(formatted) == [(1, 0, 0, 2, text, [(47, 59)])]
    assert collect_sorted_rows(
        chat.digest_formatted_conversations(formatted), "loss_chars", "formatted_chars"
    ) == [(10, len(text))]


@pytest.mark.parametrize("template", [chat.ChatTemplate(), CHAT_ML])
def test_round_trip_preserves_adversarial_and_edge_case_turns(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.marks,
        "\\",
        "<",
        "<\\",
        "/turn>",
        "|im_end|>",
        "\n",
        "é",
        "### Assistant:",
    ]
    roles = ["user", "assistant", "assistant", None, template.body]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 400_000,
        *("".join(rng.choices(fragments, k=n % 7)) for n in range(400)),
    ]
    rows = [
        (*map(rng.choice, ([None, *range(30)], [None, *range(-2, 9)], roles)), text)
        for text in texts
    ]
    rows += rows[-20:] + [
        (100 + n % 9, n % 50, roles[n % 5], text) for n, text in enumerate(texts)
    ]
    turns = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        {"part": F.lit("x"), "formatted": F.lit(0)}
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_sorted_rows(chat.audit_round_trip(turns, template))
    assert [row[:5] for row in actual] == expected_digests(rows)


def test_splits_large_conversation_into_bounded_parts(spark):
    rows = [
        (1, min(n, 500), ("user", "assistant")[n % 2], f"text {n}")
        for n in range(1_000)
    ]
    formatted = chat.format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), section_turns=100, part_bytes=1_000
    )
    num_sections, max_length = formatted.agg(
        F.count_distinct("section"), F.max(F.length("formatted"))
    ).first()
    assert num_sections == 6 and max_length < 1_050
    assert [
        row[:5]
        for row in collect_sorted_rows(chat.digest_formatted_conversations(formatted))
    ] == expected_digests(rows)


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(chat.audit_round_trip(make_df(spark, TURNS_SCHEMA, [])))
        == []
    )


@pytest.mark.parametrize("mark", ["<text>", "<te", "### ", ":", "<\\>"])
def test_rejects_delimiters_that_cannot_be_escaped(mark):
    with pytest.raises(ValueError, match="Marks"):
        chat.ChatTemplate(begin=mark)
