import hashlib
import os
import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comarca.llm import pieces, queries
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import get_data_dir, make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(
        model_file=path, add_bos=True, add_eos=True, num_threads=1
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text() | st.text(" ▁ae-=.\n") | st.text("thesingré "), min_size=1, max_size=4
    )
)
def test_encode_matches_sentencepiece(model, library, texts):
    ids = model.encode(texts)
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids) == library.decode(ids.to_pylist())


def test_encode_matches_sentencepiece_for_piece_pairs_and_tied_merges(model, library):
    vocab = [library.id_to_piece(piece_id) for piece_id in range(library.vocab_size())]
    texts = [
        piece + vocab[piece_id * 7919 % len(vocab)].lstrip("▁")
        for piece_id, piece in enumerate(vocab)
    ]
    texts += [
        template.format(char * size)
        for size in range(70)
        for char in " -*a"
        for template in ("{}", "x{}", "x{}y")
    ]
    assert model.encode(texts).to_pylist() == library.encode(texts)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([1, 2, 172, 198]),
        max_size=8,
    )
)
def test_decode_matches_sentencepiece(model, library, ids):
    assert model.decode(pa.array([ids], pa.list_(pa.int32()))) == [library.decode(ids)]


def test_round_trip_on_spark_with_edge_case_rows(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 60_000), "ab" * 20_000]
    docs = documents(spark, texts).withColumns(
        {"ids": F.lit("old"), "decoded": F.lit(0)}
    )
    actual = collect_sorted_by_id(pieces.decode(pieces.encode(docs, model), model))
    assert [row.ids for row in actual] == library.encode([text or "" for text in texts])
    assert [(row.decoded, row.n_tokens) for row in actual] == [
        (row.text or "", len(row.ids)) for row in actual
    ]


def test_handles_duplicates_null_ids_and_empty_input(spark, model):
    docs = make_df(spark, DOCS_SCHEMA, [(None, "a"), (None, "a")])
    assert (
        collect_sorted_rows(pieces.encode(docs, model, framed=False), "ids")
        == [([264],)] * 2
    )
    assert collect_sorted_rows(pieces.audit_round_trip(docs.limit(0), model)) == []
    token_ids_df = make_df(spark, "ids array<long>", [(None,), ([264, None, 264],)])
    assert collect_sorted_rows(pieces.decode(token_ids_df, model), "decoded") == [
        ("",),
        ("a a",),
    ]


def test_query_matches_sentencepiece(spark, library):
    data_dir, expected = get_data_dir("sf0.001"), []
    for doc in collect_sorted_by_id(queries.read_table(spark, data_dir, "documents")):
        ids = library.encode(doc.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in payloads),
                True,
            )
        )
    assert collect_sorted_rows(queries.piece_round_trip(spark, data_dir)) == expected
