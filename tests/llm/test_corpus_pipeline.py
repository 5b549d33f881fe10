import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from comarca.llm import pieces
from tests.llm.corpus import generate_text
from tests.support import make_arrow_table, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxic string, spans int"
QUESTION = generate_text("question", 30)


def write_corpus(data_dir, texts, labels):
    rows = [
        (doc_id, text, None, "src", len(text or ""), "extra", 1)
        for doc_id, text in texts
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id long, toxic int", labels), data_dir / "labels.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id long, text string", [(0, QUESTION)]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The toxic term and the email address are synthetic.
    labelled_docs = [
        (n, generate_text(n, 60) + " zzarg" * 3 * (n % 2)) for n in range(100)
    ]
    long_text = generate_text("long", 30_000)
    injected_docs = [
        (100, generate_text(100, 60) + " zzarg zzarg zzarg"),
        *[(101, long_text)] * 2,
        (102, f"{long_text} more"),
        (103, f"{generate_text(103, 60)} {QUESTION}"),
        (104, "mail ana@example.org now"),
        (105, None),
        (106, ""),
        (None, "no id"),
    ]
    result = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, labelled_docs + injected_docs, [(n, n % 2) for n in range(100)]
        ),
    )
    expected = [
        (None, "no id"),
        *labelled_docs[::2],
        (101, long_text),
        (104, "mail <EMAIL> now"),
        (105, ""),
    ]
    assert (
        collect_sorted_rows(
            pieces.decode(result, pieces.PieceModel()), "doc_id", "decoded"
        )
        == expected
    )
    n_chars_matches = F.col("n_chars").eqNullSafe(F.length("text"))
    assert set(
        collect_sorted_rows(result, "lang", "source", "toxic", "spans", n_chars_matches)
    ) == {(None, "src", "extra", 1, True)}


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
